"""Detection of departures with no arrival or cancellation within a timeout."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.functions.dates import to_instant, utc_literal
from tardywing.operators.joins import salted_join
from tardywing.schemas import CODE_COLUMNS
from tardywing.session import cached
from tardywing.sources.tables import PartitionedTable
from tardywing.streaming.feed import (
    ARRIVAL,
    CANCELLATION,
    DEPARTURE,
    get_event_days_in_range,
)
from tardywing.streaming.job import BatchwiseJob

_END_EVENTS_SCHEMA = (
    "flight_id long, event_ts timestamp_ntz, event_day date, batch_no long"
)
_PENDING_DEPARTURES_SCHEMA = """
    message_id long, flight_id long, carrier string, origin string, dest string, dep_ts timestamp_ntz,
    due_ts timestamp_ntz, event_day date
"""


class OverdueArrivals(BatchwiseJob):
    """Maintains a table of departures that are not followed by an end event within ``timeout``.

    An end event is an arrival or a cancellation. End events and pending departures are both
    partitioned by event day, so an end event received days late still clears the alert, and a
    departure received after its end event never raises one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = timedelta(hours=12)
    ):
        super().__init__(spark, folder)
        self._patience = timeout
        self._endings = PartitionedTable(
            spark, f"{folder}/endings", _END_EVENTS_SCHEMA, ["event_day", "batch_no"]
        )
        self._waiting = PartitionedTable(
            spark, f"{folder}/unanswered", _PENDING_DEPARTURES_SCHEMA, ["event_day"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = stream.where(
            F.col("kind").isin(DEPARTURE, ARRIVAL, CANCELLATION)
            & F.col("event_ts").isNotNull()
        )
        event_day = F.col("event_ts").cast("date").alias("event_day")
        return messages.select(
            "message_id", "flight_id", "kind", *CODE_COLUMNS, "event_ts", event_day
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        end_events = batch.where(F.col("kind") != DEPARTURE).withColumn(
            "batch_no", F.lit(batch_no)
        )
        departures = (
            batch.where(F.col("kind") == DEPARTURE)
            .withColumns(
                {
                    "dep_ts": F.col("event_ts"),
                    "due_ts": F.col("event_ts") + self._patience,
                }
            )
            .select(*self._waiting.schema.names)
        )

        def update_pending(existing: DataFrame) -> DataFrame:
            partitions = self._endings.partitions_of(
                get_event_days_in_range(batch, self._patience, self._patience), levels=1
            )
            unmatched = self._unanswered(
                existing.unionByName(departures).distinct(),
                self._endings.read(partitions),
            )
            return self._waiting.clustered(unmatched)

        with cached(batch):
            self._endings.put(
                self._endings.clustered(end_events, sized_like=end_events)
            )
            self._waiting.rewrite(
                self._waiting.partitions_of(
                    get_event_days_in_range(batch, self._patience)
                ),
                update_pending,
            )

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return the pending departures with a deadline before ``as_of``, or all of them if it is ``None``."""
        pending = self._waiting.read().drop("event_day")
        return (
            pending
            if as_of is None
            else pending.where(F.col("due_ts") < utc_literal(as_of))
        )

    def _unanswered(self, departures: DataFrame, end_events: DataFrame) -> DataFrame:
        """Anti-join departures to end events on a time range, joining each to at most one row to avoid fan-out.

        Events are grouped into time buckets as long as the timeout. A departure is matched if and only if the
        last end event in its bucket is at or after it, or the first in the next bucket is at or before its deadline.
        """
        end_ts = F.col("event_ts")
        null_ts = F.lit(None).cast("timestamp_ntz")
        bucket_rows = F.stack(
            F.lit(2),
            self._slot(end_ts),
            end_ts,
            null_ts,
            self._slot(end_ts) - 1,
            null_ts,
            end_ts,
        )
        buckets = (
            end_events.select("flight_id", bucket_rows.alias("slot", "here", "next"))
            .groupBy("flight_id", "slot")
            .agg(F.max("here").alias("last_here"), F.min("next").alias("first_next"))
        )
        is_matched = (F.col("last_here") >= F.col("dep_ts")) | (
            F.col("first_next") <= F.col("due_ts")
        )
        return (
            departures.withColumn("slot", self._slot(F.col("dep_ts")))
            .transform(salted_join, buckets, ["flight_id", "slot"], "left")
            .where(~is_matched.eqNullSafe(True))
            .select(*departures.columns)
        )

    def _slot(self, timestamp: Column) -> Column:
        epoch_micros = F.unix_micros(to_instant(timestamp))
        bucket_micros = self._patience // timedelta(microseconds=1)
        return F.floor(epoch_micros.cast("decimal(19, 0)") / bucket_micros).cast("long")
