"""Linear three-class delay model, scored with column expressions that run in Spark's generated code."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tardywing.functions.delays import CATEGORIES
from tardywing.models.features import FEATURES, Scaler
from tardywing.schemas import MODEL_WEIGHTS_SCHEMA
from tardywing.session import create_small_df
from tardywing.sources.datasets import overwrite_parquet

SCORES = tuple(f"score_{name}" for name in CATEGORIES)
PROBABILITIES = tuple(f"p_{name}" for name in CATEGORIES)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A scaler and one row of ``weights`` per class: a coefficient per standardised feature, then the intercept."""

    scaler: Scaler
    weights: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> "LinearModel":
        """Build a model from a row with the columns of ``MODEL_WEIGHTS_SCHEMA``."""
        return cls(
            Scaler(tuple(row.means), tuple(row.scales)),
            np.column_stack([row.coefficients, row.intercepts]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the model that :meth:`save` wrote to ``path``."""
        return cls.from_row(
            spark.read.schema(MODEL_WEIGHTS_SCHEMA).parquet(path).first()
        )

    @property
    def coefficients(self) -> np.ndarray:
        """The coefficient matrix, with one row per class and one column per feature."""
        return self.weights[:, :-1]

    @property
    def intercepts(self) -> np.ndarray:
        """The intercept for each class."""
        return self.weights[:, -1]

    def to_row(self) -> tuple[list, ...]:
        """Serialise the model to a tuple matching ``MODEL_WEIGHTS_SCHEMA``."""
        return (
            list(self.scaler.means),
            list(self.scaler.scales),
            self.coefficients.tolist(),
            self.intercepts.tolist(),
        )

    def to_column(self) -> Column:
        """Return the model as a literal struct column for :func:`with_prediction`."""
        return F.struct(
            *[
                F.lit(values).alias(name)
                for name, values in zip(MODEL_WEIGHTS_SCHEMA.names, self.to_row())
            ]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``label`` with its ``intercept`` and a ``coef_`` column per feature."""
        rows = zip(CATEGORIES, self.intercepts, *self.coefficients.T)
        coef_schema = ", ".join(f"coef_{name} double" for name in FEATURES)
        return create_small_df(
            spark, rows, f"label string, intercept double, {coef_schema}"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at ``path``. The scaler and weights are stored in one row to keep them in sync."""
        overwrite_parquet(
            create_small_df(spark, [self.to_row()], MODEL_WEIGHTS_SCHEMA), path
        )

    def unscaled(self) -> "LinearModel":
        """Return an equivalent model with the scaler folded into the weights, so they apply to raw features."""
        coefficients = self.coefficients / self.scaler.scales
        intercepts = self.intercepts - coefficients @ self.scaler.means
        identity_scaler = Scaler((0.0,) * len(FEATURES), (1.0,) * len(FEATURES))
        return LinearModel(identity_scaler, np.column_stack([coefficients, intercepts]))


def with_prediction(df: DataFrame, model: Column) -> DataFrame:
    """Add the class ``SCORES`` and ``prediction``, their argmax, with ties broken by lowest class index.

    ``model`` is a struct with the fields of ``MODEL_WEIGHTS_SCHEMA``. It may vary by row, and a null
    model produces null scores and a null prediction.
    """
    means, scales = model["means"], model["scales"]
    deviations = [F.col(name) - means[index] for index, name in enumerate(FEATURES)]
    scores = {}
    for class_id, name in enumerate(SCORES):
        coefficients = model["coefficients"][class_id]
        terms = [
            coefficients[index] * deviation / scales[index]
            for index, deviation in enumerate(deviations)
        ]
        scores[name] = sum(terms, model["intercepts"][class_id])
    argmax = F.coalesce(
        *[
            F.when(F.col(name) == F.greatest(*SCORES), class_id)
            for class_id, name in enumerate(SCORES)
        ]
    )
    return df.withColumns(scores).withColumn("prediction", argmax)


def with_probabilities(scored: DataFrame) -> DataFrame:
    """Add the class ``PROBABILITIES`` using softmax. The maximum score is subtracted first to avoid overflow."""
    exp_scores = _shifted_exp_scores()
    total = sum(exp_scores)
    return scored.withColumns(
        {name: value / total for name, value in zip(PROBABILITIES, exp_scores)}
    )


def cross_entropy() -> Column:
    """Return the negative log probability of the target class, which stays finite if the probability underflows."""
    target_score = F.coalesce(
        *[
            F.when(F.col("target") == index, F.col(name))
            for index, name in enumerate(SCORES)
        ]
    )
    return F.greatest(*SCORES) - target_score + F.log(sum(_shifted_exp_scores()))


def _shifted_exp_scores() -> list[Column]:
    return [F.exp(F.col(name) - F.greatest(*SCORES)) for name in SCORES]
