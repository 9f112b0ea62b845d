"""Jobs that run an initial table load and then apply incremental updates."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.incremental.corrections import CurrentFlights
from tardywing.incremental.fact_loads import IncrementalFactTable
from tardywing.incremental.history import FlightHistory
from tardywing.incremental.pair_summary import PairSummary
from tardywing.incremental.weather_revisions import RevisableFacts
from tardywing.operators.flights import filter_received_between
from tardywing.sources.datasets import read_input
from tardywing.sources.workspace import Workspace


def split_into_loads(
    flights: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[tuple[int, DataFrame]]:
    """Split flights into loads numbered from 1, starting a new load at each ``received_at`` cutoff."""
    for load_no, (start, end) in enumerate(pairwise([None, *cutoffs, None]), start=1):
        yield load_no, filter_received_between(flights, start, end)


def incremental_fact_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = (
        datetime(2024, 12, 30),
        datetime(2024, 12, 31),
        datetime(2025, 1, 1),
    ),
    repeated_load: int | None = None,
) -> DataFrame:
    """Append each load to the per-flight fact table without rewriting existing data.

    A new load starts at each of the ``cutoffs``. The load numbered ``repeated_load`` runs twice to simulate a
    retry. Appends are idempotent, so the retry adds no rows.
    """
    table = IncrementalFactTable(spark, Workspace(spark, output_dir).path("fact_loads"))
    for load_no, flights in split_into_loads(
        read_input(spark, data_dir, "flights"), cutoffs
    ):
        for _ in range(2 if load_no == repeated_load else 1):
            table.append(flights, load_no)
    return table.read()


def incremental_pair_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Build daily pair counts and means from flights received before ``cutoff``, then refresh with the rest.

    Only dates with new flights are recomputed, and these are flagged as ``refreshed``. The results match a
    full rebuild.
    """
    summary = PairSummary(spark, Workspace(spark, output_dir).path("pair_summary"))
    for load_no, flights in split_into_loads(
        read_input(spark, data_dir, "flights"), [cutoff]
    ):
        summary.update(flights, load_no)
    return summary.read().withColumn("refreshed", F.col("load_no") > 1).drop("load_no")


def upsert_flight_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Load records received before ``cutoff``, then upsert the rest, deduplicating to one row per flight.

    The most recently received record is kept for each key of date, carrier, flight number and origin. Records
    with an incomplete key are quarantined.
    """
    table = CurrentFlights(spark, Workspace(spark, output_dir).path("current_flights"))
    for load_no, records in split_into_loads(
        read_input(spark, data_dir, "flights"), [cutoff]
    ):
        table.merge(records, load_no)
    return table.read()


def flight_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 7, 1),
    as_of: datetime | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history of flight delays from records received before ``cutoff``, then merge the rest.

    Each version is valid from its ``received_at`` until that of the next version. If ``as_of`` is set, only the
    versions valid at that time are returned, so that a past report can be reproduced.
    """
    history = FlightHistory(spark, Workspace(spark, output_dir).path("flight_history"))
    for load_no, records in split_into_loads(
        read_input(spark, data_dir, "flights"), [cutoff]
    ):
        history.merge(records, load_no)
    return history.read() if as_of is None else history.known_at(as_of)


def merge_weather_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load flights and weather, then apply the latest weather revision for each date to both tables.

    Only rows for revised dates are rewritten. ``revision_id`` identifies the updated rows.
    """
    facts = RevisableFacts(spark, Workspace(spark, output_dir).path("revisable_facts"))
    facts.load(
        read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "weather")
    )
    facts.revise(read_input(spark, data_dir, "weather_revisions"))
    return facts.read()
