"""The root folder for a job's outputs and state."""

import hashlib
import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tardywing.session import new_shared_path
from tardywing.sources.datasets import overwrite_parquet
from tardywing.sources.warehouse import Warehouse

DATABASE_KEY = "spark.tardywing.database"


class Workspace:
    """A job's output folder.

    Pass ``root`` to persist tables, checkpoints and progress across runs. Otherwise, each
    run gets a unique folder under the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root or new_shared_path(spark, "runs")
        self.spark = spark
        # The catalog and the file writers would resolve a relative path against different folders.
        self.root = root.rstrip("/") if urlparse(root).scheme else os.path.abspath(root)

    def path(self, *parts: str) -> str:
        """Build a path under the workspace root."""
        return "/".join([self.root, *parts])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the Parquet output ``name`` and read it back."""
        return overwrite_parquet(df, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the Parquet output ``name``."""
        return self.spark.read.parquet(self.path(name))

    def warehouse(self) -> Warehouse:
        """Return the warehouse for this workspace's catalog tables.

        The database name is configured by ``spark.tardywing.database``. The default is derived from a hash
        of the root path, so a trial run never overwrites another workspace's tables.
        """
        default_database = (
            f"tardywing_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        return Warehouse(
            self.spark,
            self.spark.conf.get(DATABASE_KEY, default_database),
            self.path("warehouse"),
        )
