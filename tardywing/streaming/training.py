"""Streaming jobs that update the delay model as new data arrives."""

import logging

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tardywing.functions.delays import CATEGORIES, encode_category
from tardywing.models.features import FEATURES, Scaler, label_flights
from tardywing.models.linear import LinearModel
from tardywing.models.refit import WEIGHTS_SHAPE, Penalty, refit
from tardywing.models.registry import ModelRegistry, latest_model
from tardywing.operators.tally import COPIES_COLUMN, merge_row_counts, count_by_row
from tardywing.session import cached, create_small_df
from tardywing.sources.tables import SnapshotTable
from tardywing.streaming.deliveries import flights_in_batch
from tardywing.streaming.job import BatchwiseJob

logger = logging.getLogger(__name__)

# Typical feature magnitudes. An online model's scaler must be fixed before training starts and never change.
_NOMINAL_SCALER = Scaler(means=(6.5, 0.0, 0.0), scales=(3.5, 30.0, 30.0))

_ONLINE_STATE_SCHEMA = """
    batch_no long, rows_seen array<long>, curvature array<array<double>>, means array<double>, scales array<double>,
    coefficients array<array<double>>, intercepts array<double>
"""
_EXAMPLES_SCHEMA = "month int, dep_delay double, arr_delay double, target int, copies long, batch_no long"


class OnlineTrainer(BatchwiseJob):
    """Trains the linear model incrementally, one batch of flights at a time, without rereading earlier batches.

    Earlier batches are summarised as a quadratic penalty centred on the current weights, using the
    Hessian of their loss (a Laplace approximation). Each batch minimises its own loss plus that
    penalty, so there is no learning rate and batches are weighted by size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._state = SnapshotTable(spark, f"{folder}/model", _ONLINE_STATE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return label_flights(stream).select(*FEATURES, "target")

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        state = self._current()
        if batch_no <= state.batch_no:
            return
        model = LinearModel.from_row(state)
        with cached(count_by_row(batch)) as examples:
            class_counts = dict(examples.groupBy("target").sum(COPIES_COLUMN).collect())
            _, final_fit = refit(
                examples,
                model,
                Penalty(model.weights.ravel(), np.array(state.curvature)),
                tolerance=1e-3,
            )
        rows_seen = [
            prev_count + class_counts.get(target, 0)
            for target, prev_count in enumerate(state.rows_seen)
        ]
        self._state.replace(
            self._as_state(batch_no, rows_seen, final_fit.hessian, final_fit.model)
        )

    def read(self) -> DataFrame:
        """Return one row per ``label`` with its ``rows_seen`` count and its weights on unscaled features."""
        state = self._current()
        weights = LinearModel.from_row(state).unscaled().to_frame(self.spark)
        rows_seen = F.lit(state.rows_seen)[encode_category(F.col("label"))].cast("long")
        return weights.select(
            "label", rows_seen.alias("rows_seen"), *weights.columns[1:]
        )

    def _current(self) -> Row:
        if self._state.version():
            return self._state.read().first()
        initial_model = LinearModel(_NOMINAL_SCALER, np.zeros(WEIGHTS_SHAPE))
        return self._as_state(
            -1,
            [0] * len(CATEGORIES),
            Penalty.ridge(on_intercepts=0.01).curvature,
            initial_model,
        ).first()

    def _as_state(
        self,
        batch_no: int,
        rows_seen: list[int],
        hessian: np.ndarray,
        model: LinearModel,
    ) -> DataFrame:
        return create_small_df(
            self.spark,
            [(batch_no, rows_seen, hessian.tolist(), *model.to_row())],
            _ONLINE_STATE_SCHEMA,
        )


class Retrainer(BatchwiseJob):
    """Registers a new model version whenever flight files arrive. Expects input from ``csv_files.stream_lines``.

    The distinct training examples from all files so far are stored with their row counts. Each version is
    fitted to all of them, warm-started from the previous version, so no file is read twice.
    """

    def __init__(self, spark: SparkSession, folder: str, registry: ModelRegistry):
        super().__init__(spark, folder)
        self._registry = registry
        self._examples = SnapshotTable(spark, f"{folder}/examples", _EXAMPLES_SCHEMA)

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        existing_examples = self._examples.read()
        if existing_examples.where(F.col("batch_no") >= batch_no).isEmpty():
            with flights_in_batch(batch, self.folder, batch_no) as flights:
                new_examples = count_by_row(
                    label_flights(flights).select(*FEATURES, "target")
                )
                combined = merge_row_counts(
                    existing_examples.drop("batch_no").unionByName(new_examples)
                )
                self._examples.replace(
                    combined.withColumn("batch_no", F.lit(batch_no).cast("long"))
                )

        examples = self._examples.read()
        if examples.isEmpty():
            return
        initial_fit, final_fit = refit(
            examples, latest_model(self._registry.versions())[1]
        )
        # For a retried batch or one with no usable flights, the latest version has already converged.
        if final_fit is not initial_fit:
            logger.info(
                "saved model %d with objective %.1f",
                self._registry.add(final_fit.model),
                final_fit.objective,
            )

    def read(self) -> DataFrame:
        return self._registry.versions()
