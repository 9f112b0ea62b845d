"""Distributed n-gram counting, including the statistics required for Kneser-Ney smoothing.

Records are matrices with one column per n-gram: word ids followed by counts. Tasks pre-aggregate the
counts and shuffle them as compressed blocks, partitioned by the hash of the full n-gram to avoid skew
from frequent words or contexts. Each reducer writes its shard and derives the records for the next
lower order: every distinct n-gram contributes one continuation to its suffix and one follower to
its context.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardywing.llm.arrays import hash_columns, positions_by_value
from tardywing.llm.frames import group_round_robin, stored
from tardywing.llm.hash_table import SortedHashTable
from tardywing.llm.texts import LOWERCASE_TRANSLATION, TextBlock, iter_chunks

TOKENS_PER_STEP = 1 << 20
TEXT_BYTES_PER_STEP = 6 << 20

# Word ids. Unknown words map to 0, the value a table lookup returns for a missing key.
START_TOKEN_ID = 1
_FIRST_WORD_ID = 2

_END_HASH = np.uint64(0)
_FAN_OUT = 256
_BLOCK_DDL = "route long, block binary"
_BLOCK_SCHEMA = pa.schema([("route", pa.int64()), ("block", pa.binary())])


def tokenise(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased word hashes, with an end token after each text, and the text boundary offsets."""
    block = TextBlock(texts, LOWERCASE_TRANSLATION)
    return np.insert(
        block.word_hashes(), block.word_bounds[1:], _END_HASH
    ), block.word_bounds + range(len(texts) + 1)


def id_windows(ids: np.ndarray, bounds: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Left-pad each text with ``order - 1`` start tokens and yield bounded windows that overlap by that many ids."""
    padded = np.insert(
        ids.astype(np.uint64), np.repeat(bounds[:-1], order - 1), START_TOKEN_ID
    )
    for start in range(0, len(padded) - order + 1, TOKENS_PER_STEP):
        yield padded[start : start + TOKENS_PER_STEP + order - 1]


def count_words(texts_df: DataFrame, vocabulary: SortedHashTable) -> None:
    """Write each token's count and id to ``vocabulary``. Frequent tokens get small ids, which compress well."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, TEXT_BYTES_PER_STEP):
            hashes, counts = np.unique(
                tokenise(chunk["text"].to_pylist())[0], return_counts=True
            )
            yield _encode_blocks([hashes], [counts], vocabulary)

    def write_shard(
        shard: int, keys: np.ndarray, records: np.ndarray
    ) -> list[pa.RecordBatch]:
        ids = np.empty(len(keys), np.uint64)
        ids[np.argsort(~records[1], kind="stable")] = (
            np.arange(len(keys)) * vocabulary.shards + shard + _FIRST_WORD_ID
        )
        vocabulary.write(shard, keys, np.stack([records[1], ids]))
        return []

    stored(
        _reduce_by_shard(
            texts_df.mapInArrow(count_partition, _BLOCK_DDL), vocabulary, 1, write_shard
        )
    )


def count_ngrams(
    texts_df: DataFrame, vocabulary: SortedHashTable, tables: Sequence[SortedHashTable]
) -> None:
    """Write n-gram statistics to ``tables``, ordered from unigrams to the highest order.

    Highest-order n-grams store their raw count. Lower-order n-grams store their continuation count (distinct
    preceding words) and, as contexts, the total follower count and the number of followers with count 1, 2 and 3+.
    """
    order = len(tables)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, TEXT_BYTES_PER_STEP):
            hashes, bounds = tokenise(chunk["text"].to_pylist())
            for ids in id_windows(
                vocabulary.lookup_repeated(hash_columns([hashes]))[:, 1], bounds, order
            ):
                starts = np.flatnonzero(ids[order - 1 :] != START_TOKEN_ID)
                yield _encode_blocks(
                    [ids[starts + i] for i in range(order)],
                    [np.ones(len(starts), bool)],
                    tables[-1],
                )

    def make_shard_writer(size: int) -> Callable:
        def write_and_emit_lower_order(
            shard: int, keys: np.ndarray, records: np.ndarray
        ) -> list[pa.RecordBatch]:
            tables[size - 1].write(shard, keys, records[size:])
            if size == 1:
                return []
            # N-grams ending in a start token only occur as contexts.
            *words, count = records[: size + 1].compress(records[size] > 0, axis=1)
            context_counts = [
                np.zeros(len(count), bool),
                count,
                count == 1,
                count == 2,
                count > 2,
            ]
            target = tables[size - 2]
            return [
                _encode_blocks(words[1:], [count > 0], target),
                _encode_blocks(words[:-1], context_counts, target),
            ]

        return write_and_emit_lower_order

    blocks_df = texts_df.mapInArrow(count_partition, _BLOCK_DDL)
    for size in range(order, 0, -1):
        blocks_df = _reduce_by_shard(
            blocks_df, tables[size - 1], size, make_shard_writer(size)
        )
    stored(blocks_df)


def _reduce_by_shard(
    blocks_df: DataFrame, table: SortedHashTable, size: int, write_shard: Callable
) -> DataFrame:
    """Call ``write_shard`` on the aggregated records of each shard of ``table`` and return the blocks it emits.

    Partitioning a task's records directly into many shards would produce tiny blocks. In that case,
    blocks are first routed to a shard range, which each subsequent shuffle narrows.
    """

    def make_repartitioner(span: int) -> Callable[[pa.Table], pa.Table]:
        def repartition_blocks(group: pa.Table) -> pa.Table:
            records = _decode_blocks(group, size + table.columns)
            return pa.table(_encode_blocks(records[:size], records[size:], table, span))

        return repartition_blocks

    def reduce_shard(group: pa.Table) -> pa.Table:
        records = _decode_blocks(group, size + table.columns)
        keys = hash_columns(records[:size])
        keys, records = _sum_by_key(
            keys, records[:size], records[size:], np.argsort(keys)
        )
        return pa.Table.from_batches(
            write_shard(group["route"][0].as_py(), keys, records), _BLOCK_SCHEMA
        )

    span = _initial_shard_span(table)
    while span > 1:
        salted_groups = blocks_df.withColumn(
            "lane", F.spark_partition_id() % span
        ).groupBy("route", "lane")
        span //= _FAN_OUT
        blocks_df = salted_groups.applyInArrow(make_repartitioner(span), _BLOCK_DDL)
    # Write every shard, including empty ones, so that a missing file is always an error.
    shards_df = blocks_df.sparkSession.range(table.shards, numPartitions=1).select(
        "id", F.lit(None).cast("binary")
    )
    return group_round_robin(
        blocks_df.union(shards_df), F.col("route"), table.shards
    ).applyInArrow(reduce_shard, _BLOCK_DDL)


def _initial_shard_span(table: SortedHashTable) -> int:
    span = 1
    while span * _FAN_OUT < table.shards:
        span *= _FAN_OUT
    return span


def _sum_by_key(
    keys: np.ndarray,
    words: Sequence[np.ndarray],
    counts: Sequence[np.ndarray],
    order: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key. ``order`` must be a permutation that makes equal keys adjacent."""
    keys = keys[order]
    group_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], len(keys) > 0))
    unique_indices = order[group_ends]
    records = np.empty((len(words) + len(counts), len(group_ends)), np.uint64)
    for row, word in zip(records, words):
        row[:] = word[unique_indices]
    for row, count in zip(records[len(words) :], counts):
        row[:] = np.diff(
            np.cumsum(count[order], dtype=np.uint64)[group_ends], prepend=np.uint64(0)
        )
    return keys[group_ends], records


def _encode_blocks(
    words: Sequence[np.ndarray],
    counts: Sequence[np.ndarray],
    table: SortedHashTable,
    span: int | None = None,
) -> pa.RecordBatch:
    """Aggregate counts by n-gram and encode one block per ``span`` shards.

    Each block is sorted by its first word, which is delta-encoded. Each byte plane of each row is
    compressed separately, and all-zero high-order planes are omitted.
    """
    keys = hash_columns(words)
    keys, records = _sum_by_key(
        keys, words, counts, np.argsort(words[0] << 32 | keys >> 32)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    routes, blocks = [], []
    for route, positions in positions_by_value(
        table.shard_of(keys) // (span or _initial_shard_span(table))
    ):
        block = records.take(positions, axis=1)
        block[0, 1:] = np.diff(block[0])
        widths = [
            (max_value.bit_length() + 7) // 8
            for max_value in block.max(axis=1).tolist()
        ]
        rows = block.view(np.uint8)
        planes = [
            [compress(row[byte::8].copy()) for byte in range(width)]
            for row, width in zip(rows, widths)
        ]
        routes.append(route)
        blocks.append(pickle.dumps((len(positions), planes)))
    return pa.record_batch([routes, blocks], schema=_BLOCK_SCHEMA)


def _decode_blocks(group: pa.Table, num_rows: int) -> np.ndarray:
    """Decode a group's blocks into a single record matrix with ``num_rows`` rows."""
    blocks = [pickle.loads(block) for block in group["block"].drop_null().to_pylist()]
    decompress = zstandard.ZstdDecompressor().decompress
    records = np.zeros((num_rows, sum(length for length, _ in blocks)), np.uint64)
    offset = 0
    for length, planes in blocks:
        block = records[:, offset : offset + length]
        for row, row_planes in zip(block, planes):
            for byte, plane in enumerate(row_planes):
                row.view(np.uint8)[byte::8] = np.frombuffer(decompress(plane), np.uint8)
        np.cumsum(block[0], out=block[0])
        offset += length
    return records
