"""Streaming jobs that ingest flight records and flight files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.functions.dates import utc_now
from tardywing.operators.flights import filter_completed, with_totals
from tardywing.operators.weather import build_flight_facts
from tardywing.reports.monthly import category_figures
from tardywing.reports.publishing import publish_categories, published_categories
from tardywing.session import cached
from tardywing.sources.appended import AppendOnlyTable
from tardywing.sources.csv_files import (
    FLIGHT_LAYOUT,
    accepted_rows,
    inspect_headers,
    parse_lines,
    rejected_lines,
)
from tardywing.sources.datasets import overwrite_parquet
from tardywing.sources.metric_store import MetricStore
from tardywing.sources.tables import PartitionedTable, SnapshotTable
from tardywing.streaming.job import BatchwiseJob

_FILE_FLIGHTS_SCHEMA = """
    file_id long, year int, month int, day int, dep_time int, dep_delay double, arr_time int, arr_delay double,
    carrier string, origin string, dest string, total_delay double, delay_category string, batch_no long
"""
_FACTS_SCHEMA = """
    year int, month int, day int, carrier string, origin string, dest string, dep_delay double, dep_status string,
    arr_delay double, arr_status string, temp_c double, wind_kph double, humidity double, precip_mm double,
    visibility_km double, total_delay double, delay_category string, received_at timestamp_ntz
"""


@contextmanager
def flights_in_batch(
    lines: DataFrame, folder: str, batch_no: int
) -> Iterator[DataFrame]:
    """Yield the valid rows of a batch of flight files, writing header check results and rejects to ``folder``."""
    files = overwrite_parquet(
        inspect_headers(lines, FLIGHT_LAYOUT), f"{folder}/files/batch_no={batch_no}"
    )
    with cached(parse_lines(lines, files, FLIGHT_LAYOUT)) as parsed:
        overwrite_parquet(
            rejected_lines(parsed), f"{folder}/quarantine/batch_no={batch_no}"
        )
        yield accepted_rows(parsed)


class FlightFileLoader(BatchwiseJob):
    """Appends the completed flights from each incoming CSV file. Expects input from ``csv_files.stream_lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._flights = PartitionedTable(
            spark, f"{folder}/flights", _FILE_FLIGHTS_SCHEMA, ["batch_no"]
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        with flights_in_batch(batch, self.folder, batch_no) as flights:
            self._flights.put(
                with_totals(filter_completed(flights)).withColumn(
                    "batch_no", F.lit(batch_no)
                )
            )

    def read(self) -> DataFrame:
        return self._flights.read().drop("batch_no")


class FactAppender(BatchwiseJob):
    """Labels incoming flights, enriches them with daily weather and appends them to ``facts`` exactly once.

    The table can be compacted while the stream is stopped.
    """

    def __init__(self, spark: SparkSession, folder: str, weather: DataFrame):
        super().__init__(spark, folder)
        self._weather = weather
        self.facts = AppendOnlyTable(spark, f"{folder}/facts", _FACTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_flight_facts(stream, self._weather).select(
            *self.facts.schema.names
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        self.facts.append(batch, batch_no)

    def read(self) -> DataFrame:
        return self.facts.read()


class CategoryMetrics(BatchwiseJob):
    """Publishes the running count and mean delay of each category to the metric store.

    Running totals are kept in streaming state and only absolute values are published, so neither
    existing values in the store nor a retried batch can affect the result.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: MetricStore,
        clock: Callable[[], datetime] = utc_now,
    ):
        super().__init__(spark, folder)
        self._store = store
        self._clock = clock
        self._figures = SnapshotTable(
            spark,
            f"{folder}/figures",
            "delay_category string, count long, avg_delay double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return category_figures(with_totals(filter_completed(stream)))

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        self._figures.replace(batch)
        publish_categories(self._store, self._figures.read(), self._clock())

    def read(self) -> DataFrame:
        return published_categories(self._store, self._figures.read())
