"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts its texts by SHA-256 into runs. The runs are then merged along a binomial tree:
at each level, partitions whose ids differ only in the lowest bits send their runs to one parent
partition (``holder``), which performs a k-way merge. Entries with the same digest have their texts
compared, and only the one with the smaller id is kept, so even a heavily duplicated text enters a
merge only once per run. Each level also splits the digest space into more ranges (``lanes``), which
keeps the merge size constant across levels and avoids a bottleneck at the root.

Only candidate duplicates need their text shuffled with the digest. A first pass finds each partition's
globally unique digest prefixes, so the rest of the corpus text is not shuffled.
"""

import hashlib
import heapq
import math
import pickle
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tardywing.llm.addresses import filter_documents_by_key
from tardywing.llm.frames import (
    group_round_robin,
    num_partitions_for,
    salted_join,
    stored,
)
from tardywing.llm.shared_arrays import SharedArrays
from tardywing.llm.texts import (
    WHITESPACE_TRANSLATION,
    iter_chunks,
    document_key,
    map_texts,
    text_bytes,
)
from tardywing.operators.tally import (
    COPY_NO_COLUMN,
    explode_numbered_copies,
    count_by_row,
)
from tardywing.session import create_scratch_folder

_LEVELS = 3
_MERGE_BYTES = 32 << 20
_SPACE_RUNS = re.compile(rb"   *")

_RUN_SCHEMA = "holder long, lane long, run binary"
_GROUP_SCHEMA = "digest binary, keep_id long, key binary, group_size long"

# Digest, payload for collision checks, best document so far as (id is null, id, key), and row count.
Entry = tuple[bytes, bytes, tuple[bool, int, bytes], int]


def exact_duplicates(docs: DataFrame, compare_texts: bool = True) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` for each row of ``docs``.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; a null
    text equals an empty one. Exactly one row is kept per group, even among identical rows: the one with
    the smallest id, with nulls last.

    Texts with equal digests are compared byte for byte, and a hash collision raises an error. If
    ``compare_texts`` is false, they are compared by length and a second, independent 128-bit hash
    instead, and no text is shuffled.
    """
    digests = _compute_digests(docs)
    groups = stored(_merge_tree(docs, digests, compare_texts)).withColumnRenamed(
        "key", "keep_key"
    )
    joined = explode_numbered_copies(
        salted_join(
            count_by_row(digests.select("doc_id", "key", "digest")), groups, "digest"
        )
    )
    is_kept = (F.col("key") == F.col("keep_key")) & (F.col(COPY_NO_COLUMN) == 0)
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, compare_texts: bool = True) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that :func:`exact_duplicates` keeps, unchanged."""
    return filter_documents_by_key(
        docs,
        stored(_merge_tree(docs, _compute_digests(docs), compare_texts).select("key")),
    )


def normalise_whitespace(text: bytes) -> bytes:
    """Collapse each run of ASCII whitespace to a single space."""
    return _SPACE_RUNS.sub(b" ", text.translate(WHITESPACE_TRANSLATION))


def merge_runs(runs: Iterable[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one with a single entry per digest, raising on a hash collision."""
    for digest, entries in groupby(
        heapq.merge(*runs, key=itemgetter(0)), itemgetter(0)
    ):
        _, payload, best_doc, count = next(entries)
        for _, other_payload, other_doc, other_count in entries:
            if other_payload != payload:
                raise ValueError(f"different texts have the same digest {digest.hex()}")
            best_doc = min(best_doc, other_doc)
            count = count + other_count
        yield digest, payload, best_doc, count


def _texts_with_partition_id(docs: DataFrame) -> DataFrame:
    """Select each row's partition id as ``holder``, along with its ``doc_id``, ``key`` and ``text``."""
    return docs.select(
        F.spark_partition_id().alias("holder"),
        "doc_id",
        document_key().alias("key"),
        text_bytes().alias("text"),
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Return each row's partition id and identifiers with its text's ``size``, ``digest`` and digest prefix (``head``)."""

    def hash_texts(texts: Sequence[bytes]) -> list[list]:
        digests = [
            hashlib.sha256(normalise_whitespace(text)).digest() for text in texts
        ]
        return [list(map(len, texts)), digests, list(map(_digest_prefix, digests))]

    schema = "size long, digest binary, head long"
    return stored(
        map_texts(
            _texts_with_partition_id(docs),
            hash_texts,
            schema,
            carry=["holder", "doc_id", "key"],
        )
    )


def _digest_prefix(digest: bytes) -> int:
    return int.from_bytes(digest[:8], signed=True)


def _publish_unique_prefixes(
    digests: DataFrame, prefix_store: SharedArrays
) -> tuple[int | None, int | None]:
    """Publish each partition's globally unique digest prefixes.

    Returns the highest partition id and the estimated size of the largest partition in bytes.
    """

    def publish_partition(table: pa.Table) -> pa.Table:
        prefix_store.publish(
            table["holder"][0].as_py(),
            heads=np.sort(table["head"].drop_null().to_numpy()),
        )
        return table.select(["holder", "size"]).drop_null()

    prefix_counts = digests.groupBy("head").agg(
        F.count("*").alias("uses"), F.min("holder").alias("holder")
    )
    # Add a fixed overhead per entry, since even an empty text takes up space.
    partition_sizes = digests.groupBy("holder").agg(
        F.sum(F.col("size") + 256).alias("size")
    )
    combined = (
        prefix_counts.where(F.col("uses") == 1)
        .drop("uses")
        .unionByName(partition_sizes, allowMissingColumns=True)
    )
    published = combined.groupBy("holder").applyInArrow(
        publish_partition, "holder int, size long"
    )
    return tuple(published.agg(F.max("holder"), F.max("size")).first())


def _load_unique_prefixes(prefix_store: SharedArrays, holder: int) -> np.ndarray:
    """Load a partition's unique digest prefixes, or an empty array if none were published.

    Rows that land in a different partition on the second pass miss the lookup, so their text is shuffled.
    """
    try:
        return prefix_store.fetch(holder)["heads"]
    except FileNotFoundError:
        return np.empty(0, np.int64)


def _merge_tree(docs: DataFrame, digests: DataFrame, compare_texts: bool) -> DataFrame:
    """Return one row per distinct text, with the id and key of the document to keep."""
    prefix_store = SharedArrays(create_scratch_folder(docs.sparkSession))
    max_partition_id, max_partition_bytes = _publish_unique_prefixes(
        digests, prefix_store
    )
    partition_bits = (max_partition_id or 1).bit_length()
    bits_per_level = math.ceil(partition_bits / _LEVELS)
    # Each level is (low bits dropped from the partition id, number of digest ranges).
    level_shifts = [
        *range(bits_per_level, partition_bits, bits_per_level),
        partition_bits,
    ]
    levels = [
        (bits, num_partitions_for(max_partition_bytes, _MERGE_BYTES) << bits)
        for bits in level_shifts
    ]

    def build_initial_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _MERGE_BYTES):
            holder = chunk["holder"][0].as_py()
            entries = sorted(
                _iter_entries(
                    chunk, _load_unique_prefixes(prefix_store, holder), compare_texts
                ),
                key=itemgetter(0),
            )
            yield from _send(merge_runs([entries]), holder, *levels[0]).to_batches()

    def make_merge_fn(level: tuple[int, int]) -> Callable[[pa.Table], pa.Table]:
        def merge(runs: pa.Table) -> pa.Table:
            return _send(
                _merge_serialised_runs(runs), runs["holder"][0].as_py(), *level
            )

        return merge

    def group_runs(runs: DataFrame, dropped_bits: int, lanes: int) -> GroupedData:
        num_parents = 1 << (partition_bits - dropped_bits)
        group_id = F.shiftright("holder", dropped_bits) % num_parents * lanes + F.col(
            "lane"
        )
        return group_round_robin(runs, group_id, num_parents * lanes)

    runs = _texts_with_partition_id(docs).mapInArrow(build_initial_runs, _RUN_SCHEMA)
    for level, next_level in pairwise(levels):
        runs = group_runs(runs, *level).applyInArrow(
            make_merge_fn(next_level), _RUN_SCHEMA
        )
    return group_runs(runs, *levels[-1]).applyInArrow(_runs_to_groups, _GROUP_SCHEMA)


def _iter_entries(
    chunk: pa.RecordBatch, unique_prefixes: np.ndarray, compare_texts: bool
) -> Iterator[Entry]:
    for doc_id, key, text in zip(
        chunk["doc_id"].to_pylist(), chunk["key"].to_pylist(), chunk["text"]
    ):
        text = normalise_whitespace(text.as_py())
        digest = hashlib.sha256(text).digest()
        index = unique_prefixes.searchsorted(prefix := _digest_prefix(digest))
        if index < len(unique_prefixes) and unique_prefixes[index] == prefix:
            payload = b""
        else:
            payload = (
                text
                if compare_texts
                else len(text).to_bytes(8) + xxhash.xxh3_128_digest(text)
            )
        yield digest, payload, (doc_id is None, doc_id or 0, key), 1


def _send(
    entries: Iterable[Entry], holder: int, dropped_bits: int, lanes: int
) -> pa.Table:
    """Split a sorted run by digest range and serialise each part, keyed by the parent partition of ``holder``."""
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = groupby(entries, lambda entry: int.from_bytes(entry[0][:8]) * lanes >> 64)
    parent_id = holder >> dropped_bits << dropped_bits
    return pa.Table.from_pylist(
        [
            {
                "holder": parent_id,
                "lane": range_id,
                "run": compress(pickle.dumps(list(part))),
            }
            for range_id, part in parts
        ]
    )


def _merge_serialised_runs(runs: pa.Table) -> Iterator[Entry]:
    return merge_runs(
        [pickle.loads(zstandard.decompress(run.as_py())) for run in runs["run"]]
    )


def _runs_to_groups(runs: pa.Table) -> pa.Table:
    digests, _, documents, sizes = zip(*_merge_serialised_runs(runs))
    ids = pa.array(
        [None if id_is_null else doc_id for id_is_null, doc_id, _ in documents],
        pa.int64(),
    )
    return pa.table(
        {
            "digest": digests,
            "keep_id": ids,
            "key": [key for *_, key in documents],
            "group_size": sizes,
        }
    )
