"""A merge-on-read table for large datasets, where an update writes only the changed rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.operators.joins import join_null_safe
from tardywing.sources.appended import AppendOnlyTable
from tardywing.sources.files import read_marker, write_marker
from tardywing.sources.tables import PartitionedTable


class MergeOnReadTable:
    """A partitioned base table and a log of patches. Each patch replaces all earlier rows with matching ``keys``.

    Patches are merged at read time and compacted into the affected base partitions every ``fold_every``
    patches, so one partition rewrite covers many updates. A key must never change partition.
    ``join_func`` joins the rows to the patched keys; pass ``lookup_join`` if the keys may be skewed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        keys: Sequence[str],
        join_func: Callable[..., DataFrame] = join_null_safe,
        fold_every: int = 30,
    ):
        self.spark = spark
        self._base = PartitionedTable(spark, f"{path}/base", schema, partition_by)
        self._patches = AppendOnlyTable(
            spark, f"{path}/patches", f"{schema}, patch_no long"
        )
        self._loaded_marker = f"{path}/_loaded.json"
        self._keys = keys
        self._join = join_func
        self._fold_every = fold_every

    def is_loaded(self) -> bool:
        """Return whether a :meth:`load` has completed."""
        return bool(read_marker(self.spark, self._loaded_marker))

    def load(self, df: DataFrame, sized_like: DataFrame) -> None:
        """Overwrite the whole table; ``sized_like`` should have similar partition sizes and be cheap to count."""
        write_marker(self.spark, self._loaded_marker, {})
        self._base.replace(df, sized_like)
        self._patches.clear()
        write_marker(self.spark, self._loaded_marker, {"loaded": True})

    def read(self) -> DataFrame:
        """Read the table with all patches applied."""
        return self._patched(self._base.read(), self._patches.read())

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions present in ``df``, with patches applied."""
        partitions = self._base.partitions_of(df)
        return self._patched(
            self._base.read(partitions),
            self._patches.read().where(self._base.lies_in(partitions)),
        )

    def patch(self, updates: DataFrame) -> None:
        """Atomically upsert ``updates``, replacing all existing rows with matching keys."""
        patch_no = self._patches.last_batch() + 1
        self._patches.append(
            updates.withColumn("patch_no", F.lit(patch_no).cast("long")), patch_no
        )
        if (patch_no + 1) % self._fold_every == 0:
            self.fold()

    def fold(self) -> None:
        """Compact the patches into the base table. Applying them is idempotent, so an interruption is safe."""
        patches = self._patches.read()
        self._base.rewrite(
            self._base.partitions_of(patches),
            lambda existing: self._base.clustered(
                self._patched(existing, patches), sized_like=existing
            ),
        )
        self._patches.clear()

    def _patched(self, base: DataFrame, patches: DataFrame) -> DataFrame:
        if self._patches.is_empty():
            return base
        latest_per_key = patches.groupBy(*self._keys).agg(
            F.max("patch_no").alias("newest")
        )
        joined = self._join(
            base.unionByName(patches, allowMissingColumns=True),
            latest_per_key,
            self._keys,
            "left",
        )
        return joined.where(F.col("patch_no").eqNullSafe(F.col("newest"))).select(
            *base.columns
        )
