"""Test overwrites, upserts, compaction and crash recovery in the storage layer."""

import json
import time
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tardywing.session import create_small_df, temporary_settings
from tardywing.sources import appended, tables
from tardywing.sources.appended import AppendOnlyTable
from tardywing.sources.database import Database
from tardywing.sources.patched import MergeOnReadTable
from tardywing.sources.tables import PartitionedTable, SnapshotTable
from tardywing.sources.workspace import Workspace
from tests.support import row_multiset, list_data_files

SCHEMA = "id int, value string, year int"
COUNTS_SCHEMA = "delay_category string, count long"


def crash(*_):
    raise OSError("made-up crash")


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["year"])
    partitioned_table.put(
        create_small_df(
            spark,
            [(1, "a", 2020), (2, "b", 2020), (3, "c", 2021), (None, "d", None)],
            SCHEMA,
        )
    )
    return partitioned_table


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    unaffected_files = list_data_files(tmp_path / "year=2021")

    table.upsert(
        create_small_df(
            spark, [(1, "A", 2020), (None, "D", None), (5, "E", 2022)], SCHEMA
        ),
        ["id"],
    )

    assert sorted(row.value for row in table.read().collect()) == [
        "A",
        "D",
        "E",
        "b",
        "c",
    ]
    assert unaffected_files and unaffected_files <= list_data_files(tmp_path)


def test_rewrite_can_empty_a_partition(table):
    table.rewrite(["year=2020", "year=2021"], lambda df: df.where("id = 1"))
    assert sorted(row.value for row in table.read().collect()) == ["a", "d"]


def test_interrupted_partition_swap_loses_no_rows_and_recovers_on_next_write(
    spark, table, monkeypatch
):
    def truncate_partition_and_crash(_):
        create_small_df(spark, [], "id int, value string").write.parquet(
            f"{table.path}/year=2020", mode="overwrite"
        )
        crash()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "put", truncate_partition_and_crash)
        table.upsert(create_small_df(spark, [(1, "A", 2020)], SCHEMA), ["id"])
    assert sorted(row.value for row in table.read().collect()) == ["A", "b", "c", "d"]
    assert sorted(row.value for row in table.read(["year=2020"]).collect()) == [
        "A",
        "b",
    ]

    table.upsert(create_small_df(spark, [(4, "E", 2020)], SCHEMA), ["id"])

    assert sorted(row.value for row in table.read().collect()) == [
        "A",
        "E",
        "b",
        "c",
        "d",
    ]


def test_uncommitted_snapshot_is_not_visible(spark, tmp_path, monkeypatch):
    snapshots = SnapshotTable(spark, str(tmp_path), "id long")
    snapshots.replace(spark.range(1))
    snapshots.replace(snapshots.read().withColumn("id", F.col("id") + 1))

    monkeypatch.setattr(tables, "write_marker", crash)
    with pytest.raises(OSError):
        snapshots.replace(spark.range(5))

    assert row_multiset(snapshots.read()) == {(1,): 1}


def test_compaction_merges_only_small_files_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    facts = AppendOnlyTable(spark, str(tmp_path), "id long")
    batches = [
        spark.range(50_000, numPartitions=1).union(spark.range(1, numPartitions=1)),
        *[spark.range(3)] * 2,
    ]
    for batch_no in (0, 1, 1, 2):
        facts.append(batches[batch_no], batch_no)
    expected_rows = row_multiset(facts.read())
    large_files = {
        path for path in list_data_files(tmp_path) if path.stat().st_size > 50_000
    }
    assert expected_rows.total() == 50_007 and len(large_files) == 1

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(appended, "write_marker", crash)
        facts.compact(target_bytes=100_000)
    assert row_multiset(facts.read()) == expected_rows
    orphan_file_count = len(list_data_files(tmp_path)) - len(facts.read().inputFiles())

    facts.compact(target_bytes=100_000)
    files = list_data_files(tmp_path)
    facts.compact(target_bytes=100_000)
    assert row_multiset(facts.read()) == expected_rows
    assert (
        large_files < files == list_data_files(tmp_path)
        and len(files) == 2 + orphan_file_count
    )


def test_compacted_files_do_not_exceed_target_size(spark, tmp_path):
    facts = AppendOnlyTable(spark, str(tmp_path), "id long")
    facts.append(
        spark.range(50_000, numPartitions=10).select(F.xxhash64("id").alias("id")), 0
    )
    expected_rows = row_multiset(facts.read())

    facts.compact(target_bytes=100_000)

    file_sizes = [path.stat().st_size for path in list_data_files(tmp_path)]
    assert len(file_sizes) == 5 and max(file_sizes) <= 100_000
    assert row_multiset(facts.read()) == expected_rows


def test_large_appended_file_is_splittable(spark, tmp_path):
    facts = AppendOnlyTable(spark, str(tmp_path), "id long")
    facts.append(
        spark.range(2_500_000, numPartitions=1).select(F.xxhash64("id").alias("id")), 0
    )
    (path,) = list_data_files(tmp_path)
    assert pq.read_metadata(path).num_row_groups > 1
    assert facts.read().select(F.spark_partition_id()).distinct().count() > 1


def test_compaction_retains_files_from_previous_run(spark, tmp_path):
    AppendOnlyTable(spark, str(tmp_path), "id long").append(spark.range(8), 0)
    previous_files = list_data_files(tmp_path)
    reopened_table = AppendOnlyTable(spark, str(tmp_path), "id long")
    reopened_table.compact()
    assert (
        reopened_table.read().count() == 8
        and len(reopened_table.read().inputFiles()) == 1
    )
    assert previous_files < list_data_files(tmp_path)


def test_patches_replace_rows_by_key_before_and_after_compaction(spark, tmp_path):
    merge_table = MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, ["year"], ["id"], fold_every=3
    )
    base_df = create_small_df(
        spark,
        [(1, "a", 2020), (1, "b", 2020), (2, "c", 2021), (None, "d", None)],
        SCHEMA,
    )
    merge_table.load(base_df, sized_like=base_df)
    unaffected_files = list_data_files(tmp_path / "base" / "year=2021")

    for row, expected in [
        ((1, "E", 2020), "Ecd"),
        ((1, "F", 2020), "Fcd"),
        ((None, "G", None), "FGc"),
    ]:
        merge_table.patch(create_small_df(spark, [row], SCHEMA))
        assert (
            "".join(sorted(row.value for row in merge_table.read().collect()))
            == expected
        )
    assert unaffected_files < list_data_files(
        tmp_path / "base"
    ) and not list_data_files(tmp_path / "patches")


def test_warehouse_replaces_rows_and_schema_and_survives_dropped_catalog_entry(
    spark, tmp_path
):
    warehouse = Workspace(spark, str(tmp_path)).warehouse()
    warehouse.replace(
        "facts", create_small_df(spark, [(1, "a", 2020), (2, "b", 2021)], SCHEMA)
    )
    assert (
        warehouse.replace(
            "facts",
            create_small_df(
                spark, [(0.5, None), (1.5, 2022)], "share double, year int"
            ),
        )
        == 2
    )

    spark.sql(f"DROP TABLE {warehouse.database}.facts")

    assert row_multiset(warehouse.read("facts")) == {(0.5, None): 1, (1.5, 2022): 1}
    assert row_multiset(
        warehouse.sql("SELECT share FROM facts WHERE year = :year", year=2022)
    ) == {(1.5,): 1}
    assert spark.catalog.currentDatabase() == "default"


def test_warehouse_writes_partitions_concurrently_without_buffering_task_input(
    spark, tmp_path
):
    def emit_rows_then_count_open_files(_):
        years = [2020, 2021, 2022] * 50_000
        yield from [
            pa.record_batch({"year": years, "open_files": [0] * len(years)})
        ] * 2
        deadline = time.monotonic() + 20
        while (
            file_count := len(list(tmp_path.rglob("part-*.parquet")))
        ) < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pa.record_batch({"year": [2020], "open_files": [file_count]})

    warehouse = Workspace(spark, str(tmp_path)).warehouse()
    original_settings = spark.conf.getAll
    df = spark.range(1, numPartitions=1).mapInArrow(
        emit_rows_then_count_open_files, "year long, open_files long"
    )

    assert warehouse.replace("facts", df) == 300_001
    assert warehouse.read("facts").agg(F.max("open_files")).first()[0] == 3
    assert spark.conf.getAll == original_settings


def test_warehouse_handles_more_partitions_than_concurrent_writers(spark, tmp_path):
    warehouse = Workspace(spark, str(tmp_path)).warehouse()
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", "int(nullif(id % 50, 0)) AS year"
    )
    warehouse.replace("facts", df)
    assert row_multiset(warehouse.read("facts")) == row_multiset(df)


def test_workspace_defaults_to_unique_root_under_checkpoint_dir(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            first, second = Workspace(spark), Workspace(spark)
    assert first.root != second.root and first.root.startswith(str(tmp_path))


def test_database_replaces_table_schema_and_reloads_after_duplicate_write(
    spark, monkeypatch
):
    database = Database.from_session(spark)
    database.replace_table("facts", create_small_df(spark, [(1, "a", 2020)], SCHEMA))
    df = create_small_df(spark, [("late", 2)], COUNTS_SCHEMA)
    original_query = Database.query

    def duplicate_rows_once(*args):
        monkeypatch.setattr(Database, "query", original_query)
        df.write.jdbc(database.url, "facts", mode="append")
        return original_query(*args)

    monkeypatch.setattr(Database, "query", duplicate_rows_once)

    assert database.replace_table("facts", df) == 1
    assert row_multiset(database.query(spark, "SELECT * FROM facts")) == {
        ("late", 2): 1
    }
