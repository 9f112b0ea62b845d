"""Null-safe equi-joins with skew handling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tardywing.functions.keys import all_of, row_hash
from tardywing.session import get_parallelism

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024
TILE_SIDE = 2_048

_ROWS_PER_TASK = 20_000_000
_NUM_SALTS = 256


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        [
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ]
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join ``rows``, a large batch or streaming DataFrame, to a much smaller ``lookup`` table.

    The lookup table is broadcast if its measured size is at most ``broadcast_bytes``. Otherwise a
    salted shuffle join spreads each hot key across tasks. ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``.
    """
    if size_in_bytes(lookup) <= broadcast_bytes:
        return join_null_safe(rows, F.broadcast(lookup), keys, how)
    num_salts = min(_NUM_SALTS, get_parallelism(lookup.sparkSession))
    # Salt by partition id: unlike rand(), it is stable across task retries, and unlike a row hash,
    # it also spreads duplicate rows.
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return join_null_safe(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``table`` of any size with few rows per key.

    Each table row is replicated only for the salts that occur with its key. ``rows`` is scanned twice.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(row_hash(rows.columns, "salt"), F.lit(_NUM_SALTS))
    )
    replicated = join_null_safe(salted.select(*keys, "_salt").distinct(), table, keys)
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def size_in_bytes(rows: DataFrame) -> int:
    """Scan a DataFrame to estimate its size: eight bytes per value plus all variable-length data."""
    row_size = sum(
        (_variable_size(field) for field in rows.schema), F.lit(8 * len(rows.columns))
    )
    return rows.agg(F.sum(row_size)).first()[0] or 0


def _variable_size(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, AtomicType):
        return 0
    return F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_side: int = TILE_SIDE,
    weight_columns: tuple[str, str] | None = None,
) -> DataFrame:
    """Run a many-to-many inner join of two deduplicated DataFrames, balancing tasks by output size.

    Each key's matches form a matrix of left rows by right rows. If either dimension exceeds
    ``tile_side``, the matrix is split into tiles that are joined in different tasks. The task count is
    derived from the match count, since adaptive query execution sees only the much smaller input.

    ``weight_columns`` names a row-count column on each side, used to size the tiles and tasks.
    Individual rows are never split, so each weight should be well below ``tile_side``.

    Both sides are scanned more than once, so they should be materialised, cached or checkpointed.
    """
    left_weight, right_weight = (
        map(F.col, weight_columns) if weight_columns else (F.lit(1), F.lit(1))
    )
    left_sizes = left.select(
        *keys, left_weight.alias("_height"), F.lit(0).alias("_width")
    )
    combined_sizes = left_sizes.union(right.select(*keys, F.lit(0), right_weight))
    key_sizes = (
        combined_sizes.groupBy(*keys)
        .agg(F.sum("_height").alias("_height"), F.sum("_width").alias("_width"))
        .where(F.least("_height", "_width") > 0)
    )
    is_hot_key = F.greatest("_height", "_width") > tile_side
    num_matches, num_hot_keys = key_sizes.agg(
        F.sum(F.col("_height") * F.col("_width")), F.count_if(is_hot_key)
    ).first()

    if num_hot_keys:
        tile_counts = key_sizes.where(is_hot_key).select(
            *keys,
            F.ceil(F.col("_height") / tile_side).alias("_tile_row"),
            F.ceil(F.col("_width") / tile_side).alias("_tile_column"),
        )
        left = _assign_tiles(
            left, tile_counts, keys, chosen="_tile_row", repeated="_tile_column"
        )
        right = _assign_tiles(
            right, tile_counts, keys, chosen="_tile_column", repeated="_tile_row"
        )
        keys = [*keys, "_tile_row", "_tile_column"]

    # Round up to a multiple of the parallelism so that the last wave of tasks leaves no core idle.
    parallelism = get_parallelism(left.sparkSession)
    num_partitions = parallelism * math.ceil(
        (num_matches or 1) / (parallelism * _ROWS_PER_TASK)
    )
    joined = _repartition_and_join(left, right, keys, num_partitions).drop(
        "_tile_row", "_tile_column"
    )
    # Spark raises a join's partition count to its default, so coalesce to avoid writing small files.
    return joined.coalesce(num_partitions) if weight_columns else joined


def _repartition_and_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Run a null-safe inner join with exactly ``num_partitions`` partitions.

    Spark reshuffles unless the partitioning column is the only join key. The join therefore uses only
    the hash of the keys, and a range predicate on the actual keys filters out hash collisions.
    """

    def partition_by_hash(df: DataFrame, key_struct_name: str) -> DataFrame:
        return df.withColumns(
            {"_hash": row_hash(keys, "join"), key_struct_name: F.struct(*keys)}
        ).repartition(num_partitions, "_hash")

    joined = partition_by_hash(left, "_left").join(
        partition_by_hash(right, "_right").drop(*keys).hint("merge"), "_hash"
    )
    return joined.where(F.col("_left").between(F.col("_right"), F.col("_right"))).drop(
        "_hash", "_left", "_right"
    )


def _assign_tiles(
    df: DataFrame,
    tile_counts: DataFrame,
    keys: Sequence[str],
    chosen: str,
    repeated: str,
) -> DataFrame:
    """Hash each row to one tile index on the ``chosen`` axis and replicate it along the ``repeated`` axis."""
    num_buckets, num_replicas = (
        F.coalesce(F.col(axis), F.lit(1)) for axis in (chosen, repeated)
    )
    return (
        lookup_join(df, tile_counts, keys)
        .withColumn(chosen, F.pmod(row_hash(df.columns, chosen), num_buckets))
        .withColumn(repeated, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
    )
