"""Streaming jobs that join each departure to the arrivals of the same flight."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tardywing.operators.flights import with_totals
from tardywing.operators.joins import salted_join, tiled_join
from tardywing.schemas import CODE_COLUMNS
from tardywing.session import cached
from tardywing.sources.tables import PartitionedTable
from tardywing.streaming.feed import (
    ARRIVAL,
    DEPARTURE,
    LoggedFeedJob,
    get_event_days_in_range,
    deduplicate_messages,
    filter_delay_messages,
)
from tardywing.streaming.job import StreamJob

MAX_FLIGHT_DURATION = timedelta(hours=24)

_MATCHES_SCHEMA = """
    dep_message_id long, arr_message_id long, flight_id long, carrier string, origin string, dest string,
    dep_ts timestamp_ntz, arr_ts timestamp_ntz, dep_delay double, arr_delay double, total_delay double,
    delay_category string
"""


class FlightMatcher(LoggedFeedJob):
    """Appends a row for each departure and arrival of a flight where the arrival is 0 to ``max_duration`` later.

    Both bounds are inclusive. Each batch reads the log partitions around its event days, so arbitrarily late
    messages are still matched.
    """

    logged = "flight_id long, kind string, carrier string, origin string, dest string, delay double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_duration: timedelta = MAX_FLIGHT_DURATION,
    ):
        super().__init__(spark, folder)
        self._longest = max_duration
        self._matches = PartitionedTable(
            spark,
            f"{folder}/matches",
            f"{_MATCHES_SCHEMA}, batch_no long",
            ["batch_no"],
        )

    def relevant(self, feed: DataFrame) -> DataFrame:
        return filter_delay_messages(feed, DEPARTURE, ARRIVAL)

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        partitions = self.log.partitions_of(
            get_event_days_in_range(batch, self._longest, self._longest), levels=1
        )
        self.log_unseen(batch, batch_no, partitions)

        logged_messages = self.log.read(partitions).withColumn(
            "is_new", F.col("batch_no") == batch_no
        )
        changed_flights = logged_messages.where("is_new").select("flight_id").distinct()
        with cached(
            salted_join(logged_messages, changed_flights, ["flight_id"])
        ) as messages:
            self._matches.put(
                self._new_matches(messages).withColumn("batch_no", F.lit(batch_no))
            )

    def read(self) -> DataFrame:
        return self._matches.read().drop("batch_no")

    def _new_matches(self, messages: DataFrame) -> DataFrame:
        """Match new departures to all arrivals, and existing departures to new arrivals, in a single join."""
        departure_days = F.sequence(
            (F.col("arr_ts") - self._longest).cast("date"), "event_day"
        )
        departure_is_new_values = F.when(
            F.col("is_new"), F.lit([True, False])
        ).otherwise(F.lit([True]))
        departures = _select_join_side(
            messages, DEPARTURE, *CODE_COLUMNS, "event_day", "is_new"
        )
        arrivals = (
            _select_join_side(messages, ARRIVAL, "event_day", "is_new")
            .withColumn("event_day", F.explode(departure_days))
            .withColumn("is_new", F.explode(departure_is_new_values))
        )
        candidates = tiled_join(
            departures, arrivals, ["flight_id", "event_day", "is_new"]
        )
        return with_totals(
            candidates.where(_follows_within("arr_ts", "dep_ts", self._longest))
        )


class WatermarkedFlightMatcher(StreamJob):
    """A stream-stream join equivalent of ``FlightMatcher`` for messages at most ``max_lateness`` late.

    There is no message log to read, so this suits short trigger intervals. The watermark bounds the state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_lateness: str,
        max_duration: timedelta = MAX_FLIGHT_DURATION,
    ):
        super().__init__(spark, folder)
        self._max_lateness = max_lateness
        self._longest = max_duration
        self._path = f"{folder}/matches"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def select_deduplicated(kind: str, *columns: Column | str) -> DataFrame:
            return _select_join_side(
                deduplicate_messages(
                    filter_delay_messages(stream, kind), self._max_lateness
                ),
                kind,
                *columns,
            )

        departures = select_deduplicated(
            DEPARTURE, *CODE_COLUMNS, F.col("event_time").alias("dep_time")
        )
        arrivals = select_deduplicated(ARRIVAL, F.col("event_time").alias("arr_time"))
        matches = departures.join(arrivals, "flight_id").where(
            _follows_within("arr_time", "dep_time", self._longest)
        )
        result = with_totals(matches).drop("dep_time", "arr_time")
        return result.writeStream.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(_MATCHES_SCHEMA).parquet(self._path)


def _select_join_side(
    messages: DataFrame, kind: str, *columns: Column | str
) -> DataFrame:
    prefix = "dep" if kind == DEPARTURE else "arr"
    return messages.where(F.col("kind") == kind).select(
        "flight_id",
        F.col("message_id").alias(f"{prefix}_message_id"),
        F.col("event_ts").alias(f"{prefix}_ts"),
        F.col("delay").alias(f"{prefix}_delay"),
        *columns,
    )


def _follows_within(
    end_column: str, start_column: str, max_duration: timedelta
) -> Column:
    return F.col(end_column).between(
        F.col(start_column), F.col(start_column) + max_duration
    )
