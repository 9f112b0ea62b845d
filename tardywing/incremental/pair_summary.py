"""Exact daily statistics for same-day pairs, updated incrementally with new and late-arriving records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.operators.joins import lookup_join
from tardywing.operators.pair_stats import (
    compute_daily_pair_totals,
    build_delay_histogram,
    summarise_pairs,
)
from tardywing.schemas import DATE_COLUMNS
from tardywing.session import checkpoint
from tardywing.sources.tables import PartitionedTable

_HISTOGRAM_SCHEMA = "year int, month int, day int, is_arrival boolean, delay double, copies long, load_no int"
_SUMMARY_SCHEMA = "year int, month int, day int, delay_category string, num_flights long, avg_delay double, load_no int"


class PairSummary:
    """Pair count and mean total delay per date and category.

    A new flight also pairs with previously loaded flights on the same date. Each load's delay histogram
    is therefore stored, so affected dates can be recomputed without rescanning old flight records.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._histograms = PartitionedTable(
            spark, f"{folder}/histograms", _HISTOGRAM_SCHEMA, ["year", "load_no"]
        )
        self._summary = PartitionedTable(
            spark, f"{folder}/summary", _SUMMARY_SCHEMA, ["year"]
        )

    def update(self, flights_df: DataFrame, load_no: int) -> None:
        """Ingest ``flights_df`` as load ``load_no`` and upsert the statistics for the affected dates."""
        new_histogram_df = build_delay_histogram(flights_df).withColumn(
            "load_no", F.lit(load_no)
        )
        self._histograms.put(self._histograms.clustered(new_histogram_df))

        affected_dates_df = checkpoint(
            self._histograms.read()
            .where(F.col("load_no") == load_no)
            .select(*DATE_COLUMNS)
            .distinct()
        )
        histograms_df = self._histograms.read(
            self._histograms.partitions_of(affected_dates_df, levels=1)
        )
        totals_df = compute_daily_pair_totals(
            lookup_join(histograms_df, affected_dates_df, DATE_COLUMNS, "left_semi")
        )
        summary_df = summarise_pairs(totals_df, [*DATE_COLUMNS, "delay_category"])
        self._summary.upsert(
            summary_df.withColumn("load_no", F.lit(load_no)), DATE_COLUMNS
        )

    def read(self) -> DataFrame:
        """Return the summary, including the ``load_no`` that last updated each date."""
        return self._summary.read()
