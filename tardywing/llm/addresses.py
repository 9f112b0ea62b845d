"""Look up per-document results by row address to avoid shuffling the documents.

A join would shuffle every text just to attach a few bytes of results. Instead, each Parquet row is identified
by an address (file path and row index) that is stable across partitioning and task retries. Results are
grouped into blocks of consecutive addresses, and each scan task reads only the blocks it needs.
"""

from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardywing.llm.frames import stored
from tardywing.llm.shared_arrays import SharedArrays
from tardywing.llm.texts import document_key
from tardywing.session import create_scratch_folder

ROW_ADDRESS_SCHEMA = "address struct<block: long, position: long>"

_BLOCK_BITS = 14


def with_row_address(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select a unique ``address`` for each row, including duplicate rows, followed by ``columns``.

    If ``df`` is not a direct Parquet scan, it is first materialised as Parquet in the shared directory.
    """
    parquet_df = df if _is_parquet_scan(df) else stored(df)
    metadata = parquet_df.metadataColumn("_metadata")
    block_id = F.xxhash64(
        metadata["file_path"], F.shiftright(metadata["row_index"], _BLOCK_BITS)
    )
    return parquet_df.select(
        F.struct(
            block_id.alias("block"), metadata["row_index"].alias("position")
        ).alias("address"),
        *columns
    )


def publish_row_lookup(
    df: DataFrame, results_df: DataFrame
) -> Callable[[pa.StructArray], pa.Array]:
    """Store ``results_df`` (at most one ``finding`` per ``address`` in ``df``) and return a lookup function.

    Tasks call the function with a batch of addresses to get the ``finding`` for each, or null if there is none.
    """
    block_store = SharedArrays(create_scratch_folder(df.sparkSession))

    def publish_block(group: pa.Table) -> pa.Table:
        positions = group["position"].combine_chunks()
        values = group["finding"].combine_chunks()
        block_store.publish(
            group["block"][0].as_py(), positions=positions, values=values
        )
        return group.select(["block"]).slice(0, 1)

    def lookup_results(addresses: pa.StructArray) -> pa.Array:
        block_ids, positions = addresses.flatten()
        runs = pc.run_end_encode(block_ids)
        result_chunks = []
        for block_id, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            block = block_store.read(block_id)
            result_chunks.append(
                block["values"].take(
                    pc.index_in(positions[start:end], block["positions"])
                )
            )
        return pa.concat_arrays(result_chunks)

    # Also publish blocks with no results, so a missing file always indicates an error.
    all_blocks_df = df.select("address.block").distinct()
    entries_df = results_df.select("address.*", "finding").unionByName(
        all_blocks_df, allowMissingColumns=True
    )
    stored(entries_df.groupBy("block").applyInArrow(publish_block, "block long"))
    return lookup_results


def address_isin(df: DataFrame, addresses_df: DataFrame) -> Column:
    """Check whether each ``address`` in ``df`` appears in ``addresses_df``, whose addresses must be distinct."""
    lookup_results = publish_row_lookup(
        df, addresses_df.select("address", F.lit(True).alias("finding"))
    )

    def is_found(addresses: pa.Array) -> pa.Array:
        return lookup_results(addresses).is_valid()

    return F.arrow_udf(is_found, "boolean")("address")


def filter_documents_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row from ``docs_df`` for each document ``key`` in ``keys_df``.

    Among rows with the same id and text, keep the one whose other columns sort first when cast to a string.
    """
    addressed_df = with_row_address(
        docs_df, document_key().alias("key"), F.struct("*").alias("row")
    )
    tiebreaker = (
        F.col("row").withField("text", F.col("row.text").isNull()).cast("string")
    )
    candidates_df = addressed_df.select(
        "key", F.struct(tiebreaker, "address").alias("choice")
    )
    selected_df = (
        candidates_df.groupBy("key")
        .agg(F.min("choice").alias("choice"))
        .join(keys_df.select("key").distinct(), "key")
    )
    return addressed_df.where(
        address_isin(addressed_df, selected_df.select("choice.address"))
    ).select("row.*")


def _is_parquet_scan(df: DataFrame) -> bool:
    """Check whether ``df`` scans a single Parquet table with only deterministic projections and filters."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.deterministic() and plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )
