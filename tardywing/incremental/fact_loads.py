"""Flight-level fact table, loaded incrementally in numbered batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.operators.flights import filter_completed, with_totals
from tardywing.sources.tables import PartitionedTable

_SCHEMA = """
    year int, month int, day int, carrier string, origin string, dest string, dep_delay double, arr_delay double,
    total_delay double, delay_category string, received_at timestamp_ntz, load_no int
"""


class IncrementalFactTable:
    """Fact table partitioned by ``load_no``, so rerunning a load overwrites only its own partition."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _SCHEMA, ["load_no"])

    def append(self, flights_df: DataFrame, load_no: int) -> None:
        """Write the completed flights to the partition for ``load_no``."""
        self._table.put(
            with_totals(filter_completed(flights_df)).withColumn(
                "load_no", F.lit(load_no)
            )
        )

    def read(self) -> DataFrame:
        """Return all loaded flights."""
        return self._table.read()
