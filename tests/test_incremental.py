"""Test that incremental updates are idempotent and order-independent, and leave unaffected data untouched."""

import random
from datetime import datetime, timedelta

import pytest

from tardywing.incremental.corrections import CurrentFlights
from tardywing.incremental.fact_loads import IncrementalFactTable
from tardywing.incremental.history import FlightHistory
from tardywing.incremental.pair_summary import PairSummary
from tardywing.incremental.weather_revisions import RevisableFacts
from tardywing.plans import incremental_sql
from tardywing.schemas import FLIGHTS_SCHEMA, WEATHER_SCHEMA, WEATHER_REVISIONS_SCHEMA
from tardywing.session import create_small_df
from tests.support import (
    assert_same_table,
    row_multiset,
    list_data_files,
    flight,
    count_parquet_rows,
    run_sql,
    write_tables,
)

DAY = {"year": 2022, "month": 3, "day": 14}


def create_df(spark, schema, *rows):
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def test_append_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    table = IncrementalFactTable(spark, str(tmp_path))
    table.append(create_df(spark, FLIGHTS_SCHEMA, flight()), 1)
    initial_files = list_data_files(tmp_path)

    for _ in range(2):
        table.append(create_df(spark, FLIGHTS_SCHEMA, flight(), flight()), 2)

    assert row_multiset(table.read().select("load_no")) == {(1,): 1, (2,): 2}
    assert initial_files < list_data_files(tmp_path)


def test_summary_update_pairs_new_and_existing_flights_idempotently(spark, tmp_path):
    summary = PairSummary(spark, str(tmp_path))
    summary.update(
        create_df(
            spark, FLIGHTS_SCHEMA, flight(1.0, 2.0), flight(day=15), flight(year=2015)
        ),
        1,
    )
    unaffected_files = list_data_files(tmp_path / "summary" / "year=2015")

    for _ in range(2):
        summary.update(create_df(spark, FLIGHTS_SCHEMA, flight(20.0, 4.0)), 2)

    assert set(
        row_multiset(summary.read().where("year = 2022").drop("year", "month"))
    ) == {
        (14, "on_time", 2, 4.0, 2),
        (14, "late", 2, 23.0, 2),
        (15, "on_time", 1, 0.0, 1),
    }
    assert unaffected_files and unaffected_files <= list_data_files(
        tmp_path / "summary"
    )


@pytest.mark.parametrize("order", [(1, 2, 2), (2, 1)])
def test_merge_keeps_latest_record_regardless_of_load_order(spark, tmp_path, order):
    loads = {
        1: [flight(5.0, 5.0), flight(1.0, 9.0, flight=2), flight(carrier=None)],
        2: [
            flight(None, 1.0, received_at=datetime(2024, 1, 1)),
            flight(9.0, 1.0, flight=2),
        ],
    }
    table = CurrentFlights(spark, str(tmp_path))
    for load_no in order:
        table.merge(create_df(spark, FLIGHTS_SCHEMA, *loads[load_no]), load_no)

    assert row_multiset(
        table.read().select("flight", "arr_delay", "delay_category")
    ) == {(77, 1, None): 1, (2, 9, "on_time"): 1}
    assert row_multiset(table.quarantined().select("carrier", "load_no")) == {
        (None, 1): 1
    }


def test_duplicate_and_stale_revisions_are_ignored(spark, tmp_path):
    def create_revision_df(revision_id, temp_c):
        revision = {
            "revision_id": revision_id,
            "revised_at": datetime(2025, 1, revision_id),
            "temp_c": temp_c,
        }
        return create_df(spark, WEATHER_REVISIONS_SCHEMA, DAY | revision)

    facts = RevisableFacts(spark, str(tmp_path))
    facts.load(
        create_df(spark, FLIGHTS_SCHEMA, flight(), flight(), flight(day=15)),
        create_df(spark, WEATHER_SCHEMA, DAY, DAY),
    )
    assert facts.read().count() == 5
    initial_files = list_data_files(tmp_path / "facts")

    facts.revise(create_revision_df(2, 8.0))
    revised_files = list_data_files(tmp_path / "facts")
    facts.revise(create_revision_df(2, 8.0))
    facts.revise(create_revision_df(1, -3.0))

    assert row_multiset(facts.read().select("day", "temp_c", "revision_id")) == {
        (14, 8.0, 2): 2,
        (15, None, None): 1,
    }
    assert row_multiset(facts.weather().select("temp_c")) == {(8.0,): 1}
    assert initial_files < revised_files == list_data_files(tmp_path / "facts")
    assert count_parquet_rows(revised_files - initial_files) == 2


def test_merge_writes_only_changed_rows(spark, tmp_path):
    table = CurrentFlights(spark, str(tmp_path))
    flights = [flight(flight=flight_no) for flight_no in range(500)]
    table.merge(create_df(spark, FLIGHTS_SCHEMA, *flights), 1)
    initial_files = list_data_files(tmp_path / "flights")

    table.merge(
        create_df(
            spark,
            FLIGHTS_SCHEMA,
            *flights,
            flight(40.0, received_at=datetime(2024, 1, 1))
        ),
        2,
    )

    assert (
        count_parquet_rows(list_data_files(tmp_path / "flights") - initial_files) == 1
    )
    assert row_multiset(table.read().select("dep_delay")) == {(0,): 499, (40,): 1}


def test_history_matches_full_load_and_supports_point_in_time_queries(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    records = [
        flight(
            rng.choice([1.0, 1.0, None]),
            flight=i % 9,
            received_at=start + timedelta(hours=hours),
        )
        for i, hours in enumerate(sorted(rng.choices(range(0, 240, 4), k=400)))
    ]
    history = FlightHistory(spark, str(tmp_path / "history"))
    cutoff = start + timedelta(hours=130)
    loads = [
        [row for row in records if (row["received_at"] >= cutoff) == is_later]
        for is_later in (False, True)
    ]
    history.merge(create_df(spark, FLIGHTS_SCHEMA, *loads[0]), 1)
    cutoff_snapshot = row_multiset(
        history.read().where("valid_to IS NULL").drop("valid_to")
    )
    history.merge(create_df(spark, FLIGHTS_SCHEMA, *loads[1]), 2)
    merged_files = list_data_files(tmp_path / "history")

    history.merge(create_df(spark, FLIGHTS_SCHEMA, *loads[1]), 2)

    assert_same_table(
        history.read(),
        run_sql(
            write_tables(tmp_path, flights=records), incremental_sql.FLIGHT_VERSIONS
        ),
    )
    assert (
        row_multiset(history.known_at(cutoff).drop("valid_to")) == cutoff_snapshot
        and cutoff_snapshot.total() == 9
    )
    assert count_parquet_rows(list_data_files(tmp_path / "history") - merged_files) == 0
