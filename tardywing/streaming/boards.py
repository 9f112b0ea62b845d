"""Event-time window metrics for airport displays and carrier monitoring."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.functions.delays import counts_by_category, late_ratio
from tardywing.sources.tables import PartitionedTable
from tardywing.streaming.feed import (
    ARRIVAL,
    DEPARTURE,
    LoggedFeedJob,
    filter_delay_messages,
)


class WindowedStatsJob(LoggedFeedJob):
    """Aggregates metrics over ``hours``-hour windows that slide hourly, partitioned by window start date.

    Each batch recomputes the affected days from the message log, so the stream is stateless. Results for
    open windows are visible, and a late message updates the windows it belongs to.
    """

    schema: str
    groups: tuple[str, ...]
    start_column: str
    hours: int

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder, max_lateness)
        self._figures = PartitionedTable(
            spark, f"{folder}/figures", f"{self.schema}, event_day date", ["event_day"]
        )

    @abstractmethod
    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions to compute for each group and window."""

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        start_day = F.col("window.start").cast("date")
        inclusive_end = F.col("window.end") - timedelta(microseconds=1)
        windows = (
            self._in_windows(batch)
            .groupBy(start_day)
            .agg(F.collect_set(_epoch_hour()), F.max(inclusive_end))
            .collect()
        )
        affected_partitions = [f"event_day={start}" for start, *_ in windows]
        log_partitions = sorted(
            {*affected_partitions, *(f"event_day={end.date()}" for *_, end in windows)}
        )
        self.log_unseen(batch, batch_no, log_partitions)

        affected_hours = [hour for _, hours, _ in windows for hour in hours]
        recomputed = (
            self._in_windows(self.log.read(log_partitions))
            .where(_epoch_hour().isin(affected_hours))
            .groupBy(
                *self.groups,
                F.col("window.start").alias(self.start_column),
                start_day.alias("event_day"),
            )
            .agg(*self.aggregates())
        )

        def replace_affected_windows(existing: DataFrame) -> DataFrame:
            unchanged = existing.where(
                ~_epoch_hour(self.start_column).isin(affected_hours)
            )
            return self._figures.clustered(unchanged.unionByName(recomputed))

        self._figures.rewrite(affected_partitions, replace_affected_windows)

    def read(self) -> DataFrame:
        return self._figures.read().drop("event_day")

    def _in_windows(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "window", F.window("event_ts", f"{self.hours} hours", "1 hour")
        )


class AirportMonitor(WindowedStatsJob):
    """Computes departure and arrival counts by delay category, and mean delay, per airport and clock hour."""

    logged = "airport string, kind string, delay double"
    schema = "airport string, kind string, hour_start timestamp_ntz, early long, on_time long, late long, avg_delay double"
    groups = ("airport", "kind")
    start_column = "hour_start"
    hours = 1

    def relevant(self, feed: DataFrame) -> DataFrame:
        airport = F.when(F.col("kind") == DEPARTURE, F.col("origin")).otherwise(
            F.col("dest")
        )
        return filter_delay_messages(feed, DEPARTURE, ARRIVAL).withColumn(
            "airport", airport
        )

    def aggregates(self) -> list[Column]:
        return [*counts_by_category(F.col("delay")), F.avg("delay").alias("avg_delay")]


class CarrierMonitor(WindowedStatsJob):
    """Computes departure count, late ratio and maximum delay per carrier over three-hour windows that slide hourly."""

    logged = "carrier string, delay double"
    schema = "carrier string, window_start timestamp_ntz, departures long, late_share double, max_delay double"
    groups = ("carrier",)
    start_column = "window_start"
    hours = 3

    def relevant(self, feed: DataFrame) -> DataFrame:
        return filter_delay_messages(feed, DEPARTURE)

    def aggregates(self) -> list[Column]:
        delay = F.col("delay")
        metrics = {
            "departures": F.count("*"),
            "late_share": late_ratio(delay),
            "max_delay": F.max(delay),
        }
        return [metric.alias(name) for name, metric in metrics.items()]


def _epoch_hour(start_column: str = "window.start") -> Column:
    """Return the window start in hours since the epoch, which unlike a timestamp ignores the session time zone."""
    return F.expr(
        f"timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01 00:00:00', {start_column})"
    )
