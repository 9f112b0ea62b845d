"""Fact tables in the Spark catalog, for analysts to query by name."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tardywing.session import temporary_settings
from tardywing.sources.datasets import SMALL_ROW_GROUP_OPTIONS

logger = logging.getLogger(__name__)

FACT_TABLE = "fact_flights"

# One open writer per year avoids a sort and spill. Tasks that exceed this limit sort their remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class Warehouse:
    """A catalog database of external Parquet tables under ``location``, each partitioned by year."""

    spark: SparkSession
    database: str
    location: str

    def replace(self, name: str, df: DataFrame) -> int:
        """Overwrite a table, including its schema, and return the new row count."""
        self._create_database()
        writer = (
            df.write.format("parquet")
            .option("path", self.path(name))
            .partitionBy("year")
        )
        writer.options(partitionOverwriteMode="static", **SMALL_ROW_GROUP_OPTIONS)
        with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.mode("overwrite").saveAsTable(self._qualified(name))
        loaded_count = self.read(name).count()
        logger.info("loaded %d rows into %s", loaded_count, self._qualified(name))
        return loaded_count

    def read(self, name: str) -> DataFrame:
        """Read a table, re-registering it first if its catalog entry did not persist across sessions."""
        table = self._qualified(name)
        if not self.spark.catalog.tableExists(table):
            self._create_database()
            self.spark.catalog.createTable(table, self.path(name), "parquet")
            if any(
                column.isPartition for column in self.spark.catalog.listColumns(table)
            ):
                self.spark.catalog.recoverPartitions(table)
        return self.spark.table(table)

    def sql(self, sql_text: str, **parameters: object) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this warehouse's database."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(sql_text, args=parameters)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.location}/{name}"

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _create_database(self) -> None:
        escaped_location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{escaped_location}'"
        )
