"""Frequency tables: distinct rows with their occurrence counts in ``copies``.

Delays are mostly whole minutes, so the cardinality of a narrow projection plateaus as the number of
flights grows. Pairing, sampling and model fitting therefore all operate on frequency tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardywing.session import get_parallelism

COPIES_COLUMN = "copies"
COPY_NO_COLUMN = "copy_no"

_MAX_RUN_LENGTH = 65_536


def count_by_row(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``. Duplicates are combined before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES_COLUMN))


def merge_row_counts(counts_df: DataFrame) -> DataFrame:
    """Sum the counts of duplicate rows, as needed after a union or projection of frequency tables."""
    return counts_df.groupBy(*get_value_columns(counts_df)).agg(
        F.sum(COPIES_COLUMN).alias(COPIES_COLUMN)
    )


def get_value_columns(counts_df: DataFrame) -> list[str]:
    """Return all column names except ``copies``."""
    return [name for name in counts_df.columns if name != COPIES_COLUMN]


def row_weight(df: DataFrame) -> Column:
    """Return each row's weight: ``copies`` if that column exists, otherwise 1."""
    return (
        F.col(COPIES_COLUMN) if COPIES_COLUMN in df.columns else F.lit(1).cast("long")
    )


def weighted_mean(df: DataFrame, value: Column) -> Column:
    """Return an aggregate expression for the mean of ``value``, weighted by :func:`row_weight`."""
    return F.sum(row_weight(df) * value.cast("double")) / F.sum(row_weight(df))


def count_total_copies(counts_df: DataFrame) -> int:
    """Return the total number of rows that a frequency table represents."""
    return counts_df.agg(F.sum(COPIES_COLUMN)).first()[0] or 0


def explode_numbered_copies(
    counts_df: DataFrame, run_length: int = _MAX_RUN_LENGTH
) -> DataFrame:
    """Explode each distinct row into its copies, numbered from 0 in ``copy_no``.

    Counts are first split into runs and repartitioned to avoid skew, so even a row representing a
    third of the data is spread across tasks. The input is scanned once.
    """
    columns = get_value_columns(counts_df)
    copies = F.col(COPIES_COLUMN)
    start = F.col("_start")
    run_starts = F.when(copies > 0, F.sequence(F.lit(0), copies - 1, F.lit(run_length)))
    runs = counts_df.withColumn("_start", F.explode(run_starts))
    repartitioned = runs.repartition(
        get_parallelism(counts_df.sparkSession), *columns, "_start"
    )
    return repartitioned.select(
        *columns,
        F.explode(F.sequence(start, F.least(start + run_length, copies) - 1)).alias(
            COPY_NO_COLUMN
        ),
    )


def split_into_runs(counts_df: DataFrame, run_length: int) -> DataFrame:
    """Split each row into runs of at most ``run_length`` copies, with each run's start offset in ``copy_no``."""
    copies = F.col(COPIES_COLUMN)
    run_starts = F.when(copies > 0, F.sequence(F.lit(0), copies - 1, F.lit(run_length)))
    runs = counts_df.withColumn(COPY_NO_COLUMN, F.explode(run_starts))
    return runs.withColumn(
        COPIES_COLUMN, F.least(copies - F.col(COPY_NO_COLUMN), F.lit(run_length))
    )


def expand_row_counts(counts_df: DataFrame, balanced: bool = False) -> DataFrame:
    """Expand a frequency table into individual rows; the inverse of :func:`count_by_row`.

    Set ``balanced`` to skip the shuffle when the input is already split into short, evenly distributed runs.
    """
    if balanced:
        repeats = F.array_repeat(F.lit(True), F.col(COPIES_COLUMN).cast("int"))
        return counts_df.withColumn(COPIES_COLUMN, F.explode(repeats)).drop(
            COPIES_COLUMN
        )
    return explode_numbered_copies(counts_df).drop(COPY_NO_COLUMN)
