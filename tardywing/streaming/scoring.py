"""Streaming jobs that score incoming flights with saved models."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.functions.delays import LATE
from tardywing.models.evaluation import accuracy
from tardywing.models.features import label_flights
from tardywing.models.linear import LinearModel, with_prediction
from tardywing.models.registry import latest_model, with_model_as_of
from tardywing.schemas import CODE_COLUMNS, DATE_COLUMNS, DELAY_COLUMNS
from tardywing.sources.tables import PartitionedTable
from tardywing.streaming.job import BatchwiseJob

_PREDICTIONS_SCHEMA = """
    year int, month int, day int, carrier string, origin string, dest string, dep_delay double, arr_delay double,
    received_at timestamp_ntz, model_id long, prediction int, batch_no long
"""
_DAILY_QUALITY_SCHEMA = "received_date date, flights long, accuracy double, missed_late long, received_year int"


class FlightScorer(BatchwiseJob):
    """Scores each flight with the latest model as of its ``received_at`` time and appends the prediction.

    ``versions`` is called for every batch, so a new model takes effect without a restart.
    """

    def __init__(
        self, spark: SparkSession, folder: str, versions: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self.versions = versions
        self._predictions = PartitionedTable(
            spark, f"{folder}/predictions", _PREDICTIONS_SCHEMA, ["batch_no"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return label_flights(stream).select(
            *DATE_COLUMNS, *CODE_COLUMNS, *DELAY_COLUMNS, "received_at"
        )

    def with_model(self, flights: DataFrame) -> DataFrame:
        """Add the ``model_id`` and ``model`` used to score each flight."""
        return with_model_as_of(flights, self.versions(), "received_at")

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        scored = with_prediction(self.with_model(batch), F.col("model"))
        self._predictions.put(scored.withColumn("batch_no", F.lit(batch_no)))

    def read(self) -> DataFrame:
        return self._predictions.read().drop("batch_no")


class LatestModelScorer(FlightScorer):
    """Scores each batch with the latest model at processing time, regardless of when its flights were received."""

    def with_model(self, flights: DataFrame) -> DataFrame:
        model_id, model = latest_model(self.versions())
        return flights.withColumns(
            {"model_id": F.lit(model_id).cast("long"), "model": model.to_column()}
        )


class ModelMonitor(BatchwiseJob):
    """Tracks model accuracy and late-class false negatives per received date. The state is one row per date."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, model: LinearModel):
        super().__init__(spark, folder)
        self._model = model
        self._days = PartitionedTable(
            spark, f"{folder}/figures", _DAILY_QUALITY_SCHEMA, ["received_year"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        scored = with_prediction(label_flights(stream), self._model.to_column())
        return scored.groupBy(
            F.col("received_at").cast("date").alias("received_date")
        ).agg(
            F.count("*").alias("flights"),
            accuracy(scored),
            F.count_if((F.col("target") == LATE) & (F.col("prediction") != LATE)).alias(
                "missed_late"
            ),
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        self._days.upsert(
            batch.withColumn("received_year", F.year("received_date")),
            ["received_date"],
        )

    def read(self) -> DataFrame:
        return self._days.read().drop("received_year")
