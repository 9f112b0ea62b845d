"""Gap-based sessionisation of late departures at each airport."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardywing.functions.dates import utc_literal
from tardywing.functions.delays import is_late
from tardywing.operators.joins import lookup_join
from tardywing.session import checkpoint
from tardywing.sources.tables import PartitionedTable
from tardywing.streaming.feed import DEPARTURE, LoggedFeedJob, filter_delay_messages

_SESSIONS_SCHEMA = """
    origin string, first_ts timestamp_ntz, last_ts timestamp_ntz, departures long, delay_minutes double,
    batch_no long, last_day date
"""
_SUM_COLUMNS = ("departures", "delay_minutes")


class DelaySessioniser(LoggedFeedJob):
    """Groups each airport's late departures into sessions in which consecutive events are at most ``gap`` apart.

    Each batch pre-aggregates its new messages into time buckets of length ``gap``, so no bucket spans two
    sessions. The default gap gives at most 48 buckets per airport per day, regardless of traffic. The buckets
    are merged with adjacent stored sessions, and only changed sessions are rewritten. Unlike a session window,
    this needs no watermark, so an arbitrarily late message can merge two sessions.
    """

    logged = "origin string, delay double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_lateness: str | None = None,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, folder, max_lateness)
        self._gap = gap
        self._spells = PartitionedTable(
            spark, f"{folder}/spells", _SESSIONS_SCHEMA, ["last_day"]
        )

    def relevant(self, feed: DataFrame) -> DataFrame:
        return filter_delay_messages(feed, DEPARTURE).where(
            F.col("origin").isNotNull() & is_late(F.col("delay"))
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        partitions = self.log.partitions_of(batch, levels=1)
        self.log_unseen(batch, batch_no, partitions)
        buckets = checkpoint(
            self._slots(
                self.log.read(
                    [f"{partition}/batch_no={batch_no}" for partition in partitions]
                )
            )
        )
        if buckets.isEmpty():
            return

        self._spells.recover()
        changed = checkpoint(
            self._chain(buckets.unionByName(self._neighbours(buckets), True), batch_no)
        )
        superseded = changed.select("origin", F.inline("absorbed"))

        def replace_superseded_sessions(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(superseded, ["origin", "first_ts"], "left_anti")
            return self._spells.clustered(
                unchanged.unionByName(changed.drop("absorbed"))
            )

        affected_days = changed.select("last_day").union(superseded.select("last_day"))
        self._spells.rewrite(
            self._spells.partitions_of(affected_days), replace_superseded_sessions
        )

    def read(self) -> DataFrame:
        return self._spells.read().drop("batch_no", "last_day")

    def _slots(self, messages: DataFrame) -> DataFrame:
        buckets = messages.groupBy(
            "origin",
            F.window("event_ts", f"{self._gap // timedelta(seconds=1)} seconds"),
        ).agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count("*").alias("departures"),
            F.sum("delay").alias("delay_minutes"),
        )
        return buckets.drop("window")

    def _neighbours(self, buckets: DataFrame) -> DataFrame:
        """Return the stored sessions within ``gap`` of the time range covered by their airport's new buckets."""
        time_ranges = buckets.groupBy("origin").agg(
            (F.min("first_ts") - self._gap).alias("since"),
            (F.max("last_ts") + self._gap).alias("until"),
        )
        min_ts, max_ts = time_ranges.agg(F.min("since"), F.max("until")).first()
        candidates = self._spells.read().where(F.col("last_day") >= min_ts.date())
        candidates = lookup_join(
            candidates.where(F.col("first_ts") <= utc_literal(max_ts)),
            time_ranges,
            ["origin"],
            "inner",
        )
        return candidates.where("last_ts >= since AND first_ts <= until").drop(
            "since", "until"
        )

    def _chain(self, intervals: DataFrame, batch_no: int) -> DataFrame:
        """Merge intervals into sessions and return those that contain a new bucket.

        The ``absorbed`` column lists the stored sessions that each one supersedes.
        """
        origin_window = Window.partitionBy("origin").orderBy("first_ts")
        prev_max_ts = F.max("last_ts").over(
            origin_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_stored = F.col("batch_no").isNotNull()
        # On a retry, a session written by this batch already includes its buckets, so reuse its totals.
        sums = [
            F.coalesce(
                F.max(F.when(F.col("batch_no") == batch_no, F.col(name))), F.sum(name)
            )
            for name in _SUM_COLUMNS
        ]
        return (
            intervals.withColumn(
                "follows_a_pause", F.col("first_ts") > prev_max_ts + self._gap
            )
            .withColumn("spell", F.count_if("follows_a_pause").over(origin_window))
            .groupBy("origin", "spell")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                *[total.alias(name) for name, total in zip(_SUM_COLUMNS, sums)],
                F.max("last_ts").cast("date").alias("last_day"),
                F.collect_list(
                    F.when(is_stored, F.struct("first_ts", "last_day"))
                ).alias("absorbed"),
                F.bool_and(is_stored).alias("is_unchanged"),
            )
            .where(~F.col("is_unchanged"))
            .withColumn("batch_no", F.lit(batch_no).cast("long"))
            .drop("spell", "is_unchanged")
        )
