"""Deduplication of redelivered records to their latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the ``order`` columns, with nulls sorting lowest.

    The remaining columns break ties, so the result is independent of input order. Using an aggregate
    instead of a window means each task shuffles only one candidate per key, even for hot keys.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
