"""Row clustering for partitioned writes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.functions.keys import row_hash
from tardywing.operators.tally import row_weight
from tardywing.session import get_parallelism

_MIN_ROWS_PER_TASK = 20_000
# Splits are hashed to tasks, so they must be smaller than the target task size to balance the load.
_SPLITS_PER_TASK = 4


def target_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return how many of ``total_rows`` one task can process without becoming a straggler."""
    return max(math.ceil(total_rows / get_parallelism(spark)), _MIN_ROWS_PER_TASK)


def cluster_by(
    df: DataFrame, columns: Sequence[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Co-locate rows by the partition ``columns`` to reduce the number of files per partition.

    Spark splits a group once it exceeds the advisory partition size. For skewed data, pass
    ``sized_like``, a DataFrame or frequency table with similar groups that is cheap to count. Any group
    above the target rows per task is then also salted, regardless of its size in bytes.
    """
    salt = (
        F.lit(0)
        if sized_like is None
        else F.spark_partition_id() % _splits_per_group(sized_like, columns)
    )
    return (
        df.withColumn("_salt", salt).hint("rebalance", *columns, "_salt").drop("_salt")
    )


def _splits_per_group(df: DataFrame, columns: Sequence[str]) -> Column:
    group_hash = row_hash(columns, "group")
    sizes = dict(
        df.groupBy(*columns)
        .agg(F.sum(row_weight(df)).alias("size"))
        .select(group_hash, "size")
        .collect()
    )
    target_size = target_rows_per_task(df.sparkSession, sum(sizes.values()))
    skewed_splits = {
        key: math.ceil(_SPLITS_PER_TASK * size / target_size)
        for key, size in sizes.items()
        if size > target_size
    }
    if not skewed_splits:
        return F.lit(1)
    splits_map = F.map_from_arrays(
        F.lit(list(skewed_splits)), F.lit(list(skewed_splits.values()))
    )
    return F.coalesce(F.try_element_at(splits_map, group_hash), F.lit(1))
