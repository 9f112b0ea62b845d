"""Test the streaming jobs with out-of-order data, late data, restarts and replayed batches."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tardywing import plans
from tardywing.plans import facts_sql, streams_sql
from tardywing.sources.datasets import stream_input
from tardywing.sources.tables import PartitionedTable
from tardywing.streaming.boards import AirportMonitor, CarrierMonitor
from tardywing.streaming.job import BatchwiseJob
from tardywing.streaming.matching import WatermarkedFlightMatcher
from tardywing.streaming.replay import FlightLandingZone
from tardywing.streaming.spells import DelaySessioniser
from tardywing.streaming.status import FlightStatus
from tests.support import (
    assert_same_table,
    row_multiset,
    list_data_files,
    flight,
    make_message,
    get_physical_plan,
    count_parquet_rows,
    run_sql,
    write_rows,
    write_tables,
)

NOON = datetime(2024, 12, 25, 12)

STREAMS = {
    plans.stream_flight_files: ("flight_lines", streams_sql.COMPLETED_FILE_FLIGHTS),
    plans.stream_fact_flights: ("flights", facts_sql.DELIVERED_FLIGHT_FACTS),
    plans.stream_category_metrics: ("flights", streams_sql.FLIGHT_CATEGORY_STATS),
    plans.stream_score_flights: ("flights", streams_sql.PREDICTIONS_AT_DELIVERY),
    plans.stream_model_monitor: ("flights", streams_sql.DAILY_MODEL_QUALITY),
    plans.stream_merge_delays: ("flight_feed", streams_sql.MATCHED_MESSAGES),
    plans.stream_flight_status: ("flight_feed", streams_sql.FLIGHT_STATUSES),
    plans.stream_airport_board: ("flight_feed", streams_sql.AIRPORT_HOURLY_STATS),
    plans.stream_carrier_monitor: ("flight_feed", streams_sql.CARRIER_WINDOWS),
    plans.stream_delay_spells: ("flight_feed", streams_sql.DELAY_SESSIONS),
    plans.stream_overdue_arrivals: ("flight_feed", streams_sql.OVERDUE_DEPARTURES),
}


def deliver(data_dir: Path, table: str, rows: list[dict]) -> str:
    """Write the rows to a new file in an input table's directory and return ``data_dir`` as a string."""
    table_dir = data_dir / f"{table}.parquet"
    write_rows(
        table_dir / f"delivery-{len(list(table_dir.glob('*')))}.parquet", table, rows
    )
    return str(data_dir)


def split_into_random_deliveries(
    rows: list[dict], num_deliveries: int
) -> list[list[dict]]:
    """Split rows randomly so that most arrive late, keeping rows with the same ``file_id`` together."""
    deliveries = [[] for _ in range(num_deliveries)]
    rng = random.Random(1)
    for row in rows:
        deliveries[
            (
                row["file_id"] % num_deliveries
                if "file_id" in row
                else rng.randrange(num_deliveries)
            )
        ].append(row)
    return deliveries


def crash_after_writing(job: BatchwiseJob, stream):
    """Replace ``BatchwiseJob.writer`` with a writer that fails after writing a batch but before Spark commits it."""

    def write_and_crash(batch_df, batch_no):
        job.write_batch(batch_df, batch_no)
        raise RuntimeError("made-up crash")

    return (
        job.prepare(stream)
        .writeStream.outputMode(job.output_mode)
        .foreachBatch(write_and_crash)
    )


@pytest.mark.parametrize("job", STREAMS)
def test_stream_handles_out_of_order_data_restarts_and_batch_replay(
    spark, awkward_tables, tmp_path, monkeypatch, job
):
    source_table, sql = STREAMS[job]
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    write_tables(
        input_dir,
        **{name: rows for name, rows in awkward_tables.items() if name != source_table},
    )
    first, second, third = split_into_random_deliveries(awkward_tables[source_table], 3)

    job(spark, deliver(input_dir, source_table, first), output_dir)
    deliver(input_dir, source_table, second)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(BatchwiseJob, "writer", crash_after_writing)
        job(spark, str(input_dir), output_dir)
    result = job(spark, deliver(input_dir, source_table, third), output_dir)

    assert_same_table(result, run_sql(str(input_dir), sql))


def test_file_with_old_modification_time_is_loaded(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    write_tables(input_dir, weather=[])
    plans.stream_fact_flights(
        spark, deliver(input_dir, "flights", [flight()]), output_dir
    )
    deliver(input_dir, "flights", [flight()])
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(
        input_dir / "flights.parquet" / "delivery-1.parquet", (old_mtime, old_mtime)
    )

    assert plans.stream_fact_flights(spark, str(input_dir), output_dir).count() == 2


def test_late_message_merges_two_sessions_across_midnight(spark, tmp_path):
    midnight = datetime(2024, 12, 26)
    gap = timedelta(minutes=30)
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    messages = [
        make_message(n, n, "departure", time)
        for n, time in enumerate([midnight - gap, midnight + gap])
    ]
    old_message = make_message(9, 9, "departure", datetime(2024, 12, 1))
    assert (
        plans.stream_delay_spells(
            spark,
            deliver(input_dir, "flight_feed", [*messages, old_message]),
            str(output_dir),
        ).count()
        == 3
    )
    old_session_files = list_data_files(
        output_dir / "delay_spells" / "spells" / "last_day=2024-12-01"
    )

    sessions = plans.stream_delay_spells(
        spark,
        deliver(input_dir, "flight_feed", [make_message(2, 2, "departure", midnight)]),
        str(output_dir),
    )

    assert row_multiset(sessions.where("departures > 1")) == {
        ("AAA", midnight - gap, midnight + gap, 3, 60.0): 1
    }
    assert sessions.count() == 2
    assert old_session_files and old_session_files <= list_data_files(
        output_dir / "delay_spells" / "spells"
    )


def test_departure_is_overdue_after_deadline_until_arrival_is_reported(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    data_dir = deliver(
        input_dir, "flight_feed", [make_message(1, 1, "departure", NOON)]
    )
    assert plans.stream_overdue_arrivals(
        spark, data_dir, output_dir, as_of=NOON + timedelta(hours=12)
    ).isEmpty()
    assert (
        plans.stream_overdue_arrivals(
            spark, data_dir, output_dir, as_of=NOON + timedelta(hours=13)
        ).count()
        == 1
    )

    deliver(
        input_dir,
        "flight_feed",
        [make_message(2, 1, "arrival", NOON + timedelta(hours=12))],
    )
    assert plans.stream_overdue_arrivals(spark, data_dir, output_dir).isEmpty()


def test_drops_only_messages_exceeding_max_lateness(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    on_time_messages = [make_message(1, 1, "departure", NOON)]
    plans.stream_airport_board(
        spark,
        deliver(input_dir, "flight_feed", on_time_messages),
        output_dir,
        max_lateness="2 days",
    )
    late_messages = [
        make_message(1 + days, 1, "departure", NOON - timedelta(days=days))
        for days in (0, 1, 3)
    ]

    result = plans.stream_airport_board(
        spark,
        deliver(input_dir, "flight_feed", late_messages),
        output_dir,
        max_lateness="2 days",
    )

    assert row_multiset(result.select("hour_start", "late")) == {
        (NOON, 1): 1,
        (NOON - timedelta(days=1), 1): 1,
    }


def test_matching_is_exact_within_watermark_and_evicts_state(
    spark, awkward_tables, tmp_path
):
    input_dir = tmp_path / "data"
    job = WatermarkedFlightMatcher(spark, str(tmp_path / "output"), "10 days")
    recent_messages = [
        row
        for row in awkward_tables["flight_feed"]
        if row["sent_at"] > datetime(2024, 12, 24)
    ]
    for delivery in split_into_random_deliveries(recent_messages, 2):
        deliver(input_dir, "flight_feed", delivery)
    job.catch_up(stream_input(spark, str(input_dir), "flight_feed", files_per_batch=1))

    future_messages = [
        make_message(-n, 0, kind, datetime(2025, 2, 1))
        for n, kind in enumerate(["departure", "arrival"])
    ]
    query = job.start(
        stream_input(
            spark, deliver(input_dir, "flight_feed", future_messages), "flight_feed"
        ),
        every=None,
    )
    query.awaitTermination()

    assert_same_table(job.read(), run_sql(str(input_dir), streams_sql.MATCHED_MESSAGES))
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        <= 4
    )


@pytest.mark.parametrize("kind", [AirportMonitor, CarrierMonitor, DelaySessioniser])
def test_windowed_streams_are_stateless_and_read_only_affected_partitions(
    spark, tmp_path, monkeypatch, kind
):
    input_dir = tmp_path / "data"
    job = kind(spark, str(tmp_path / "output"))
    history = [
        make_message(days, days, "departure", NOON - timedelta(days=days))
        for days in range(4)
    ]
    job.catch_up(
        stream_input(spark, deliver(input_dir, "flight_feed", history), "flight_feed")
    )
    read_partitions = []
    monkeypatch.setattr(
        job.log,
        "read",
        lambda days: read_partitions.extend(days)
        or PartitionedTable.read(job.log, days),
    )

    late_messages = [
        history[2],
        make_message(9, 9, "departure", NOON - timedelta(days=2)),
    ]
    query = job.start(
        stream_input(
            spark, deliver(input_dir, "flight_feed", late_messages), "flight_feed"
        ),
        every=None,
    )
    query.awaitTermination()

    assert not query.lastProgress.stateOperators
    assert {partition.split("/")[0] for partition in read_partitions} == {
        "event_day=2024-12-23"
    }


def test_single_message_writes_one_row_and_compaction_preserves_statuses(
    spark, tmp_path
):
    input_dir = tmp_path / "data"
    job = FlightStatus(spark, str(tmp_path / "output"), compact_every=3)

    def ingest(*messages):
        job.catch_up(
            stream_input(
                spark, deliver(input_dir, "flight_feed", list(messages)), "flight_feed"
            )
        )
        return list_data_files(tmp_path / "output" / "flights")

    initial_files = ingest(*[make_message(n, n, "departure", NOON) for n in range(500)])
    assert (
        count_parquet_rows(
            ingest(make_message(600, 50, "cancellation", NOON, delay=None))
            - initial_files
        )
        == 1
    )
    assert count_parquet_rows(ingest(make_message(601, 51, "arrival", NOON))) == 500

    assert row_multiset(job.read().select("status")) == {
        ("departed",): 498,
        ("cancelled",): 1,
        ("arrived",): 1,
    }
    assert [row.status for row in job.look_up(50).collect()] == ["cancelled"]
    assert (
        "EqualTo(flight_id,50)" in get_physical_plan(job.look_up(50))
        and job.look_up(999).isEmpty()
    )


def test_fact_stream_continues_after_compaction(spark, awkward_dir, tmp_path):
    result = plans.compact_streamed_facts(spark, awkward_dir, str(tmp_path))

    expected = run_sql(awkward_dir, facts_sql.DELIVERED_FLIGHT_FACTS)
    assert_same_table(result.drop("files_before", "files_after"), expected)
    [(files_before, files_after)] = row_multiset(
        result.select("files_before", "files_after")
    )
    assert files_before >= 10 and files_after == 1
    assert (
        len(list(tmp_path.glob("compacted_fact_stream/checkpoint/commits/[0-9]*"))) > 10
    )
    assert len(list_data_files(tmp_path / "compacted_fact_stream" / "facts")) == len(
        result.inputFiles()
    )


def test_each_batch_of_large_delivery_has_multiple_partitions(spark, tmp_path):
    landing_zone = FlightLandingZone(spark, str(tmp_path), ["flight"], batches=2)
    sizes_by_batch = []
    landing_zone.deliver(spark.range(400_000, numPartitions=1).toDF("flight"), 1)

    def record_partition_sizes(batch_df, _):
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        sizes_by_batch.append([row_count for _, row_count in counts_df.collect()])

    writer = landing_zone.stream().writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.foreachBatch(record_partition_sizes).trigger(
        availableNow=True
    ).start().awaitTermination()

    assert [sum(partition_sizes) for partition_sizes in sizes_by_batch] == [
        200_000,
        200_000,
    ]
    assert all(len(partition_sizes) >= 4 for partition_sizes in sizes_by_batch)


def test_starting_stream_preserves_session_settings(spark, tmp_path):
    original_settings = spark.conf.getAll
    plans.stream_flight_status(spark, write_tables(tmp_path, flight_feed=[]))
    assert spark.conf.getAll == original_settings
