"""Test that results are matched to the correct rows by row address without shuffling the documents."""

import pytest
from pyspark.sql import functions as F

from tardywing.llm.addresses import with_row_address, filter_documents_by_key
from tardywing.llm.packing import pack_documents
from tardywing.llm.texts import document_key
from tardywing.session import temporary_settings
from tests.support import row_multiset, get_physical_plan

NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Return a single-file Parquet table with several blocks and many row groups. A third of its rows are identical."""
    path = str(tmp_path_factory.mktemp("addresses") / "documents")
    doc_id = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    conflicting_cols = [
        F.lit(name).alias(name)
        for name in ("address", "block", "finding", "choice", "_metadata")
    ]
    columns = [
        doc_id.alias("doc_id"),
        F.concat(F.lit("text "), doc_id).alias("text"),
        *conflicting_cols,
    ]
    docs_df = spark.range(NUM_ROWS, numPartitions=1).select(
        *columns, F.lit(None).cast("string").alias("source")
    )
    docs_df.write.option("parquet.block.size", 16_384).parquet(path)
    return spark.read.parquet(path)


def test_filters_by_key_without_shuffle_when_file_splits_change(spark, table):
    selected_df = (
        table.where(F.col("doc_id") % 7 == 1)
        .where(F.col("doc_id") < 30_000)
        .union(table.where("doc_id = -1"))
    )
    filtered_df = filter_documents_by_key(
        table, selected_df.select(document_key().alias("key"))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        assert row_multiset(filtered_df) == row_multiset(selected_df.distinct())
    assert filtered_df.inputFiles() == table.inputFiles()
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_row_addresses_reuse_input_files_after_filter_and_are_unique_after_explode(
    table,
):
    filtered_df = table.where(F.col("doc_id").between(0, 30)).select("doc_id")
    assert with_row_address(filtered_df, "doc_id").inputFiles() == table.inputFiles()
    exploded_df = filtered_df.withColumn("side", F.explode(F.lit([0, 1])))
    assert with_row_address(exploded_df).distinct().count() == 2 * filtered_df.count()


def test_packs_duplicate_rows_across_blocks_without_shuffle(table):
    packed_df = pack_documents(table, capacity=30)
    assert "Exchange" not in get_physical_plan(packed_df)
    assert row_multiset(packed_df.select("doc_id", "text")) == row_multiset(
        table.select("doc_id", "text")
    )
    assert packed_df.select("sequence_id", "offset").distinct().count() == NUM_ROWS
