"""DataFrame helpers that keep partitions balanced under key skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tardywing.session import materialise, get_parallelism, temporary_settings

_NUM_SALTS = 256
_TASKS_PER_CORE = 32


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage, where it survives executor loss, and clean up its shuffle files."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialise(df)


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed for ``total_size``, with a minimum of one."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def group_round_robin(df: DataFrame, group_id: Column, num_groups: int) -> GroupedData:
    """Group by a ``group_id`` less than ``num_groups``, assigning groups to partitions round-robin.

    This balances equal-sized groups, whereas hash partitioning would give some tasks none and others several.
    """
    num_partitions = min(num_groups, _TASKS_PER_CORE * get_parallelism(df.sparkSession))
    return (
        df.withColumn("_number", group_id.cast("int"))
        .repartitionById(num_partitions, "_number")
        .groupBy("_number")
    )


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_fn: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add ``output_col``, holding ``agg_fn`` (sum, min or max) of ``value`` over each row's group.

    A plain window would put an entire group in one task, so rows are first pre-aggregated by group
    and salt. ``df`` is read twice, and its ``keys`` must not be null.
    """
    salted = _with_salt(df)
    partial_aggs = salted.groupBy(*keys, "_salt").agg(agg_fn(value).alias(output_col))
    group_aggs = partial_aggs.withColumn(
        output_col, agg_fn(F.col(output_col)).over(Window.partitionBy(*keys))
    )
    return salted.join(group_aggs, [*keys, "_salt"]).drop("_salt")


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to a ``lookup_df`` of any size with few rows per key.

    Each lookup row is replicated only for the salts its join key occurs with. ``skewed_df`` is read twice.
    """
    salted = _with_salt(skewed_df)
    salted_lookup = (
        salted.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted.join(salted_lookup, [join_key, "_salt"], how).drop("_salt")


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a ``_salt`` column from the row hash. Unlike a random salt, it is stable across reads and task retries."""
    return df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALTS)))
