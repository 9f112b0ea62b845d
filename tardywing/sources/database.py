"""Loading and querying a relational database over JDBC."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tardywing.session import is_local_mode

logger = logging.getLogger(__name__)

JDBC_URL_KEY = "spark.tardywing.jdbc.url"

_EMBEDDED_URL = "jdbc:derby:memory:tardywing;create=true"


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC source."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    batch_size: int = 10_000
    text_type: str = "VARCHAR(255)"
    identifier_quote: str = '"'

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.tardywing.jdbc.url``.

        If unset, local mode falls back to the embedded Derby database that ships with Spark.
        Other processes cannot access that database, so the setting is required on a cluster.
        """
        url = spark.conf.get(JDBC_URL_KEY, None)
        if url is None and not is_local_mode(spark):
            raise RuntimeError(
                f"set {JDBC_URL_KEY} to a database that all executors can reach"
            )
        return cls(url or _EMBEDDED_URL)

    def replace_table(self, name: str, df: DataFrame, max_attempts: int = 3) -> int:
        """Drop, recreate and load a table, and return its row count.

        Each task commits independently, so a task that fails just after committing writes duplicates on retry.
        The row count is therefore validated after each load, and the table is reloaded on a mismatch.
        """
        expected_count = df.count()
        writer = df.write.format("jdbc").mode("overwrite")
        writer.options(
            url=self.url,
            dbtable=name,
            numPartitions=self.max_connections,
            batchsize=self.batch_size,
        )
        # Some JDBC dialects map strings to a large-object type, which cannot be used in GROUP BY.
        text_column_types = [
            f"`{column.name}` {self.text_type}"
            for column in df.schema
            if column.dataType == StringType()
        ]
        if text_column_types:
            writer.option("createTableColumnTypes", ", ".join(text_column_types))

        for _ in range(max_attempts):
            writer.options(**self.options).save()
            loaded_count = int(
                self.query(
                    df.sparkSession, f"SELECT COUNT(*) AS n FROM {name}"
                ).first()[0]
            )
            if loaded_count == expected_count:
                logger.info("loaded %d rows into database table %s", loaded_count, name)
                return loaded_count
            logger.warning(
                "database table %s holds %d rows instead of %d",
                name,
                loaded_count,
                expected_count,
            )
        raise RuntimeError(
            f"database table {name} has the wrong number of rows after {max_attempts} loads"
        )

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a SQL query down to the database so that only the result is transferred to Spark."""
        return (
            spark.read.format("jdbc")
            .options(url=self.url, query=sql)
            .options(**self.options)
            .load()
        )

    def quoted(self, column: str) -> str:
        """Quote a column name for use in SQL, since Spark creates columns with quoted identifiers."""
        return f"{self.identifier_quote}{column}{self.identifier_quote}"
