"""The live feed of departure, arrival and cancellation messages."""

import math
from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.functions.dates import to_instant
from tardywing.functions.numbers import has_value
from tardywing.sources.tables import PartitionedTable
from tardywing.streaming.job import BatchwiseJob

DEPARTURE = "departure"
ARRIVAL = "arrival"
CANCELLATION = "cancellation"


def filter_delay_messages(feed: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds that have both an event time and a delay."""
    return feed.where(
        F.col("kind").isin(*kinds)
        & F.col("event_ts").isNotNull()
        & has_value(F.col("delay"))
    )


def get_event_days_in_range(
    messages: DataFrame, lookback: timedelta, lookahead: timedelta = timedelta(0)
) -> DataFrame:
    """Return every ``event_day`` from ``lookback`` before to ``lookahead`` after each message, rounded up to days."""
    days_before, days_after = (
        math.ceil(span / timedelta(days=1)) for span in (lookback, lookahead)
    )
    days = F.sequence(
        F.date_sub("event_day", days_before), F.date_add("event_day", days_after)
    )
    return messages.select(F.explode(days).alias("event_day"))


def deduplicate_messages(feed: DataFrame, max_lateness: str) -> DataFrame:
    """Drop duplicates and messages more than ``max_lateness`` (e.g. ``"7 days"``) behind the latest event time.

    Adds ``event_time``, the time-zone-aware form of ``event_ts``, as the watermark column that bounds the state.
    """
    messages = feed.withColumn("event_time", to_instant(F.col("event_ts")))
    return messages.withWatermark("event_time", max_lateness).dropDuplicates(
        ["message_id", "event_time"]
    )


class LoggedFeedJob(BatchwiseJob):
    """Base class for jobs that keep a deduplicated Parquet message log, partitioned by event day.

    Deduplicating in streaming state means either dropping late messages or retaining every ID forever. Here a
    batch reads only the affected log partitions, so old days add no cost and arbitrarily late messages still count.
    """

    # DDL schema of the columns logged in addition to the message ID and event time.
    logged: str

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder)
        schema = f"message_id long, event_ts timestamp_ntz, {self.logged}, event_day date, batch_no long"
        self.log = PartitionedTable(
            spark, f"{folder}/messages", schema, ["event_day", "batch_no"]
        )
        self._max_lateness = max_lateness

    @abstractmethod
    def relevant(self, feed: DataFrame) -> DataFrame:
        """Return the messages this job processes, with at least the ``logged`` columns."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = self.relevant(stream).withColumn(
            "event_day", F.col("event_ts").cast("date")
        )
        if self._max_lateness is not None:
            messages = deduplicate_messages(messages, self._max_lateness)
        return messages.select(*self.log.schema.names[:-1])

    def log_unseen(
        self, batch: DataFrame, batch_no: int, partitions: Sequence[str]
    ) -> None:
        """Log the messages not seen in an earlier batch. ``partitions`` must cover their event days."""
        existing = self.log.read(partitions).where(F.col("batch_no") < batch_no)
        incoming = batch.withColumn("batch_no", F.lit(batch_no))
        self.log.put(
            self.log.clustered(
                incoming.distinct().join(existing, "message_id", "left_anti"),
                sized_like=incoming,
            )
        )
