"""Features, target and feature scaling for the delay model.

The target is derived by thresholding the sum of two features. Because of this target leakage, high
accuracy indicates a correct fit, not forecasting skill; see ``predeparture`` for the forecasting model.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.functions.delays import (
    CATEGORIES,
    class_number,
    encode_category,
    total_delay,
)
from tardywing.operators.flights import filter_completed
from tardywing.operators.tally import (
    COPIES_COLUMN,
    merge_row_counts,
    row_weight,
    weighted_mean,
)
from tardywing.session import checkpoint, create_small_df

FEATURES = ("month", "dep_delay", "arr_delay")
FIRST_TEST_YEAR = 2023


class NoTrainingRowsError(ValueError):
    """Raised when there are no rows to fit a scaler or model on."""


def with_target(flights: DataFrame) -> DataFrame:
    """Filter to completed flights and add ``target``, the class index of the total delay."""
    return filter_completed(flights).withColumn("target", class_number(total_delay()))


def label_flights(flights: DataFrame) -> DataFrame:
    """Filter to flights that have all three features and add ``target``."""
    return with_target(flights).dropna(subset="month")


def label_merged_rows(merged_df: DataFrame) -> DataFrame:
    """Filter to merged rows that have all three features and encode their delay category as ``target``."""
    return merged_df.dropna(subset="month").withColumn(
        "target", encode_category(F.col("delay_category"))
    )


def three_class_target() -> Column:
    """Return ``target`` as ``label`` with three-class metadata, so MLlib keeps classes missing from the data."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CATEGORIES)}}
    return F.col("target").cast("double").alias("label", metadata=metadata)


def split_by_year(
    df: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before ``first_test_year`` and test rows from that year on, dropping null years."""
    return df.where(F.col("year") < first_test_year), df.where(
        F.col("year") >= first_test_year
    )


def count_examples(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Count rows by features, target and ``extra_cols``. Accepts labelled rows or pre-aggregated row counts."""
    return merge_row_counts(
        df.select(*extra_cols, *FEATURES, "target", row_weight(df).alias(COPIES_COLUMN))
    )


def distinct_examples(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the checkpointed result of :func:`count_examples` for model training.

    For an estimator that does not resample, using ``copies`` as sample weights gives the same model as
    training on the raw rows, while each iteration scans only the distinct examples instead of every flight.
    """
    return checkpoint(count_examples(df, *extra_cols))


@dataclass(frozen=True)
class Scaler:
    """Standardisation parameters: a mean and a scale for each feature, in ``FEATURES`` order."""

    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, examples: DataFrame) -> "Scaler":
        """Compute count-weighted means and population standard deviations. Constant features get scale 1."""
        return cls.fit_and_count(examples)[0]

    @classmethod
    def fit_and_count(cls, examples: DataFrame) -> tuple["Scaler", int]:
        """Like :meth:`fit`, but also return the weighted row count, computed in the same pass."""
        # Use a constant feature's value as its mean so that its standard deviation is exactly zero.
        mean_exprs = [
            F.when(F.min(name) == F.max(name), F.min(name)).otherwise(
                weighted_mean(examples, F.col(name))
            )
            for name in FEATURES
        ]
        row_count, *means = examples.agg(
            F.sum(row_weight(examples)), *mean_exprs
        ).first()
        if None in means:
            raise NoTrainingRowsError("there are no training rows")
        deviations = [F.col(name) - mean for name, mean in zip(FEATURES, means)]
        variances = examples.agg(
            *[
                weighted_mean(examples, deviation * deviation)
                for deviation in deviations
            ]
        ).first()
        return (
            cls(
                tuple(means),
                tuple(math.sqrt(variance) or 1.0 for variance in variances),
            ),
            row_count,
        )

    def standardised(self) -> list[Column]:
        """Return ``(value - mean) / scale`` for each feature."""
        return [
            (F.col(name) - mean) / scale
            for name, mean, scale in zip(FEATURES, self.means, self.scales)
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its mean and scale."""
        return create_small_df(
            spark,
            zip(FEATURES, self.means, self.scales),
            "feature string, mean double, scale double",
        )
