"""Partitioned and snapshot tables that update plain Parquet safely. Both assume a single writer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tardywing.operators.clustering import cluster_by
from tardywing.operators.joins import join_null_safe
from tardywing.session import cached, create_small_df
from tardywing.sources.datasets import overwrite_parquet
from tardywing.sources.files import exists, read_marker, write_marker

# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A large table in which an update rewrites only the affected partitions.

    Partition columns must be integers or dates. A partition is identified by its relative path, such as
    ``year=2024/month=7``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._pending_rows = f"{path}/_pending/rows"
        self._pending_marker = f"{path}/_pending/replaces.json"

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others.

        Partitions with a pending rewrite are read from the staging folder.
        """
        folders = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{name}" for name in partitions]
        )
        existing_folders = [folder for folder in folders if exists(self.spark, folder)]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        rows = (
            reader.parquet(*existing_folders)
            if existing_folders
            else create_small_df(self.spark, [], self.schema)
        )
        if pending_partitions := read_marker(self.spark, self._pending_marker).get(
            "partitions"
        ):
            staged_rows = self.spark.read.schema(self.schema).parquet(
                self._pending_rows
            )
            requested_rows = (
                staged_rows
                if partitions is None
                else staged_rows.where(self.lies_in(partitions))
            )
            rows = rows.where(~self.lies_in(pending_partitions)).unionByName(
                requested_rows
            )
        return rows.select(*self.schema.names)

    def partitions_of(self, rows: DataFrame, levels: int | None = None) -> list[str]:
        """Return the distinct partition paths of ``rows``, optionally limited to the first ``levels`` columns."""
        partition_values = rows.select(*self.partition_by[:levels]).distinct()
        return sorted(
            name for (name,) in partition_values.select(self._folder(levels)).collect()
        )

    def lies_in(self, partitions: Sequence[str]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        return self._folder(
            max((name.count("=") for name in partitions), default=None)
        ).isin(*partitions)

    def replace(self, rows: DataFrame, sized_like: DataFrame) -> None:
        """Overwrite the whole table; see :func:`cluster_by` for ``sized_like``."""
        overwrite_parquet(
            self.clustered(rows, sized_like), self.path, *self.partition_by
        )

    def put(self, rows: DataFrame, **options: object) -> None:
        """Write ``rows`` idempotently using dynamic partition overwrite."""
        writer = rows.select(*self.schema.names).write.options(
            partitionOverwriteMode="dynamic", **options
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=self.partition_by)

    def rewrite(
        self, partitions: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``partitions`` with ``transform(rows)``, whose output must stay within those partitions.

        A ``transform`` that shuffles should end with :meth:`clustered`, or every task writes to every partition.
        Overwriting multiple partitions is not atomic, so the new rows are staged first. An interrupted
        rewrite is completed from the staging folder before the next one begins.
        """
        self.recover()
        if not partitions:
            return
        existing_partitions = [
            name for name in partitions if exists(self.spark, f"{self.path}/{name}")
        ]
        transformed = transform(self.read(existing_partitions)).select(
            *self.schema.names
        )
        if existing_partitions:
            overwrite_parquet(transformed, self._pending_rows)
            write_marker(
                self.spark,
                self._pending_marker,
                {"partitions": list(partitions), "stored": existing_partitions},
            )
            self.recover()
        else:
            self.put(transformed)

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates``, replacing all existing rows with matching keys. A key must never change partition."""

        def merge(existing: DataFrame) -> DataFrame:
            unchanged = join_null_safe(
                existing, updates.select(*keys), keys, "left_anti"
            )
            return self.clustered(unchanged.unionByName(updates))

        with cached(updates):
            self.rewrite(self.partitions_of(updates), merge)

    def clustered(
        self, rows: DataFrame, sized_like: DataFrame | None = None
    ) -> DataFrame:
        """Select the table's columns from ``rows`` and cluster the result for writing with :func:`cluster_by`."""
        return cluster_by(
            rows.select(*self.schema.names), self.partition_by, sized_like
        )

    def recover(self) -> None:
        """Complete a pending ``rewrite`` from its staged rows, if there is one."""
        replaced_partitions = read_marker(self.spark, self._pending_marker).get(
            "stored"
        )
        if not replaced_partitions:
            return
        staged_rows = self.spark.read.schema(self.schema).parquet(self._pending_rows)
        self.put(staged_rows)
        # Dynamic overwrite skips partitions with no remaining rows, so clear them explicitly.
        for empty_partition in sorted(
            set(replaced_partitions) - set(self.partitions_of(staged_rows))
        ):
            overwrite_parquet(
                staged_rows.drop(*self.partition_by).limit(0),
                f"{self.path}/{empty_partition}",
            )
        write_marker(self.spark, self._pending_marker, {})

    def _folder(self, levels: int | None) -> Column:
        values = {
            name: F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in self.partition_by
        }
        return F.concat_ws(
            "/",
            *[
                F.concat(F.lit(f"{name}="), values[name])
                for name in self.partition_by[:levels]
            ],
        )


@dataclass(frozen=True)
class SnapshotTable:
    """A small table that is overwritten atomically, so readers never see a partial write.

    Versions alternate between two folders. A version is committed by writing its marker after its data,
    so a new snapshot can be derived from the current one and a failed write leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table has never been written."""
        return max(
            read_marker(self.spark, self._marker(slot)).get("version", 0)
            for slot in (0, 1)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. The result remains valid through one subsequent ``replace``."""
        version = self.version()
        if version == 0:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(version))

    def replace(self, rows: DataFrame) -> None:
        """Write and commit ``rows`` as the new snapshot."""
        version = self.version() + 1
        rows.write.parquet(self._folder(version), mode="overwrite")
        write_marker(self.spark, self._marker(version), {"version": version})

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot-{version % 2}"

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/_version.json"
