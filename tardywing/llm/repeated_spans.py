"""Suffix array deduplication: remove every long substring that is repeated in a corpus (Lee et al., 2022).

A suffix array of the whole corpus does not fit in one task, so the corpus is partitioned without losing matches:

1. Split texts into segments such that equal windows fall in segments with the same anchor.
2. Filter out segments whose anchor occurs only once, as they contain no duplicates. This drops most of the corpus.
3. Shuffle the remaining distinct segments by anchor and index them in blocks, where interval
   expansion on the Burrows-Wheeler transform finds the repeated windows.
4. For a skewed anchor with too many distinct segments for one block, such as the edge of a boilerplate passage,
   repeat from step 1 with longer anchors. The longest anchor is the whole window, which always resolves the skew.

Word windows follow the same steps, using words instead of bytes.

Documents are never shuffled: segment requests and matched spans are looked up by row address.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardywing.llm.addresses import (
    ROW_ADDRESS_SCHEMA,
    with_row_address,
    address_isin,
    publish_row_lookup,
)
from tardywing.llm.bwt import MAX_BLOCK_BYTES, find_repeated_windows
from tardywing.llm.frames import (
    num_partitions_for,
    salted_join,
    stored,
    with_group_aggregate,
)
from tardywing.llm.segments import Segmenter
from tardywing.llm.texts import iter_chunks, text_bytes
from tardywing.llm.word_windows import search_words, word_segments

MIN_LENGTH = 400
MIN_PASSAGE_WORDS = 51

# A block is flushed at this size. The last anchor added can contribute as much again, hence half the maximum.
_BLOCK_BYTES = MAX_BLOCK_BYTES // 2
_BLOCKS_PER_TASK = 8

_SEGMENT_SCHEMA = f"{ROW_ADDRESS_SCHEMA}, start long, size long, anchor long, digest binary, periodic boolean"
_SEGMENT_TEXT_SCHEMA = (
    "anchor long, digest binary, copies long, crowded boolean, text binary"
)
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = _BLOCK_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row of ``docs``.

    A byte is removed if it is in a substring of ``min_length`` UTF-8 bytes that also occurs at another position,
    in the same text or another. All occurrences are removed, including overlapping ones, and matches never cross
    text boundaries. Spans are the maximal removed ranges, given as ``start`` and exclusive ``end``.

    If ``min_words`` is set, an extra ``has_repeat`` column flags texts that have a span or a repeated passage of
    that many words, regardless of its byte length. Such passages do not affect ``spans`` or ``kept``.

    Null texts are treated as empty, and texts shorter than the minimum are unchanged. Duplicate rows match each
    other. IDs only label the output, so they may be null or non-unique. ``block_bytes`` limits task memory
    and does not affect the result.
    """
    _check_lengths(min_length, min_words, block_bytes)
    texts = with_row_address(
        docs.select("doc_id", "text"), "doc_id", text_bytes().alias("text")
    )
    ranges_by_text = stored(
        _group_ranges_by_text(_repeated_byte_ranges(texts, min_length, block_bytes))
    )
    derived_columns = {"cut": _remove_spans(publish_row_lookup(texts, ranges_by_text))}
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    columns = [
        "doc_id",
        n_bytes,
        "cut.spans",
        F.coalesce("cut.kept", "text").alias("kept"),
    ]
    if min_words is not None:
        passages = _repeated_word_ranges(
            texts,
            min_words,
            min_length,
            block_bytes,
            settled=ranges_by_text.select("address"),
        )
        derived_columns["has_passage"] = address_isin(
            texts, passages.select("address").distinct()
        )
        columns.append(
            ((F.size("cut.spans") > 0) | F.col("has_passage")).alias("has_repeat")
        )
    return texts.withColumns(derived_columns).select(*columns)


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_words: int | None = None,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`repeated_spans` from ``text``, leaving all other columns unchanged.

    If ``min_words`` is set, also remove every passage of that many words that is repeated byte for byte,
    regardless of its byte length. Words are split on whitespace; punctuation around the passage may differ.

    If a span boundary falls inside a character, the whole character is removed. Rows whose text is
    removed entirely are dropped. Texts without spans are unchanged, including null and empty ones.
    """
    _check_lengths(min_length, min_words, block_bytes)
    rows = with_row_address(
        docs, F.struct("*").alias("row"), text_bytes().alias("text")
    )
    ranges = _repeated_byte_ranges(rows, min_length, block_bytes)
    if min_words is not None:
        ranges = ranges.union(
            _repeated_word_ranges(rows, min_words, min_length, block_bytes)
        )
    deduped = _remove_spans(
        publish_row_lookup(rows, _group_ranges_by_text(ranges)), whole_characters=True
    )
    remaining = rows.select("row", deduped["kept"].cast("string").alias("left")).where(
        ~F.col("left").eqNullSafe("")
    )
    return remaining.select(
        F.col("row").withField("text", F.coalesce("left", "row.text")).alias("row")
    ).select("row.*")


def _check_lengths(min_length: int, min_words: int | None, block_bytes: int) -> None:
    if not 0 < min_length <= block_bytes <= _BLOCK_BYTES:
        raise ValueError(
            f"the lengths must satisfy 0 < min_length <= block_bytes <= {_BLOCK_BYTES}"
        )
    if min_words is not None and min_words < 3:
        raise ValueError("a passage must have at least three words")


def _group_ranges_by_text(ranges: DataFrame) -> DataFrame:
    """Collect the ranges for each ``address`` into ``finding``. They are unsorted and may overlap."""
    return ranges.groupBy("address").agg(
        F.collect_set(F.struct("start", "end")).alias("finding")
    )


def _repeated_byte_ranges(
    texts: DataFrame, min_length: int, block_bytes: int
) -> DataFrame:
    """Return the ranges covered by repeated windows of ``min_length`` bytes."""
    text_df = texts.select("address", "text")
    anchor_lengths = sorted(
        {max(1, min_length // 6), min_length - min_length // 25, min_length}
    )
    segmenters = [
        partial(_byte_segments, length=min_length, anchor_length=size)
        for size in anchor_lengths
    ]
    return _repeated_ranges(
        text_df, segmenters, partial(_search_block, length=min_length), block_bytes
    )


def _repeated_word_ranges(
    texts: DataFrame,
    min_words: int,
    max_bytes: int,
    block_bytes: int,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Return the ranges covered by repeated windows of ``min_words`` words shorter than ``max_bytes`` bytes."""
    # A word plus its space can take two bytes in the text but three in the transform, so use smaller blocks.
    block_bytes //= 2
    if 2 * max_bytes > block_bytes:
        raise ValueError(
            "with min_words, block_bytes must be at least four times min_length"
        )
    text_df = texts.select("address", "text")
    window_kwargs = {"words": min_words, "max_bytes": max_bytes}
    anchor_lengths = sorted(
        {max(1, min_words // 6), min_words - 2 - min_words // 25, min_words}
    )
    segmenters = [
        partial(word_segments, **window_kwargs, anchor_words=size)
        for size in anchor_lengths
    ]
    return _repeated_ranges(
        text_df,
        segmenters,
        partial(search_words, **window_kwargs),
        block_bytes,
        settled,
    )


def _repeated_ranges(
    text_df: DataFrame,
    segmenters: Sequence[Callable],
    search_fn: Callable,
    block_bytes: int,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Return ``address``, ``start`` and ``end`` rows that cover exactly the repeated windows in ``text_df``.

    ``segmenters`` split a list of texts using increasingly long anchors, and ``search_fn`` finds repeats in a block.
    Texts at the ``settled`` addresses are still matched against, but their own ranges may be omitted.
    """
    segments = stored(
        text_df.mapInArrow(
            lambda batches: _segment(batches, segmenters[0]), _SEGMENT_SCHEMA
        )
    )
    with_counts = with_group_aggregate(
        segments, ["anchor"], "uses", F.sum, F.col("periodic").cast("int") + 1
    )
    candidates = stored(with_counts.where(F.col("uses") > 1).drop("uses", "periodic"))
    if settled is not None:
        pending_anchors = (
            candidates.join(settled, "address", "left_anti").select("anchor").distinct()
        )
        candidates = stored(salted_join(candidates, pending_anchors, "anchor"))
    distinct = stored(_distinct_segments(candidates, text_df, block_bytes))

    is_skewed = F.col("crowded")
    n_bytes, has_skew = distinct.agg(
        F.sum(F.when(~is_skewed, F.octet_length("text"))), F.bool_or(is_skewed)
    ).first()
    num_blocks = num_partitions_for(n_bytes, _BLOCK_BYTES)
    num_cores = text_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_blocks, num_cores), num_partitions_for(num_blocks, _BLOCKS_PER_TASK)
    )
    sorted_df = (
        distinct.where(~is_skewed)
        .repartition(num_tasks, "anchor")
        .sortWithinPartitions("anchor")
    )
    matches = sorted_df.mapInArrow(
        lambda batches: _search_batches(batches, search_fn, block_bytes),
        "digest binary, low long, high long",
    )
    if has_skew:
        skewed_df = with_row_address(
            distinct.where(is_skewed), "digest", "copies", "text"
        )
        skewed_ranges = _repeated_ranges(
            skewed_df.select("address", "text"), segmenters[1:], search_fn, block_bytes
        )
        matches = matches.union(
            skewed_ranges.join(skewed_df, "address").select("digest", "start", "end")
        )
        matches = matches.union(
            skewed_df.where(F.col("copies") > 1).select(
                "digest", F.lit(0), F.octet_length("text")
            )
        )

    occurrences = salted_join(candidates, matches, "digest")
    return occurrences.selectExpr(
        "address", "start + low AS start", "start + high AS end"
    )


def _byte_segments(
    texts: Sequence[bytes], length: int, anchor_length: int
) -> Iterator[tuple]:
    segmenter = Segmenter(length, anchor_length)
    return (
        (index, *segment)
        for index, text in enumerate(texts)
        for segment in segmenter.segments(text)
    )


def _segment(
    batches: Iterable[pa.RecordBatch], segment_fn: Callable
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        rows = list(segment_fn(chunk["text"].to_pylist()))
        if rows:
            text_indices, *columns = map(pa.array, zip(*rows))
            names = ["address", "start", "size", "anchor", "digest", "periodic"]
            yield pa.record_batch(
                [chunk["address"].take(text_indices), *columns], names=names
            )


def _distinct_segments(
    candidates: DataFrame, text_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Return distinct segments with ``text``, ``copies`` and a ``crowded`` flag for anchors that exceed a block."""
    first_location = F.min(F.struct("address", "start")).alias("place")
    distinct = candidates.groupBy("anchor", "digest", "size").agg(
        F.count("*").alias("copies"), first_location
    )
    with_sizes = with_group_aggregate(
        distinct, ["anchor"], "anchor_bytes", F.sum, F.col("size")
    )
    is_skewed = (F.col("anchor_bytes") > block_bytes).alias("crowded")
    requests = F.collect_list(
        F.struct("anchor", "digest", "copies", is_skewed, "place.start", "size")
    )
    lookup_requests = publish_row_lookup(
        text_df, with_sizes.groupBy("place.address").agg(requests.alias("finding"))
    )

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requested = (
            batch.append_column("wanted", lookup_requests(batch["address"])).drop_null()
            for batch in batches
        )
        for chunk in iter_chunks(requested):
            texts, text_indices = (
                chunk["text"].to_pylist(),
                chunk["wanted"].value_parent_indices().to_pylist(),
            )
            segments = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
            locations = zip(
                text_indices,
                segments["start"].to_pylist(),
                segments["size"].to_pylist(),
            )
            segment_texts = pa.array(
                [texts[i][start : start + size] for i, start, size in locations],
                pa.binary(),
            )
            yield segments.drop_columns(["start", "size"]).append_column(
                "text", segment_texts
            )

    return text_df.mapInArrow(extract_segments, _SEGMENT_TEXT_SCHEMA)


def _search_batches(
    batches: Iterable[pa.RecordBatch], search_fn: Callable, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack segments sorted by anchor into blocks, never splitting an anchor, and search each block."""
    names = ("anchor", "digest", "copies", "text")
    rows = (
        row
        for chunk in iter_chunks(batches)
        for row in zip(*(chunk[name].to_pylist() for name in names))
    )
    block, size = [], 0
    for _, segments in groupby(rows, itemgetter(0)):
        for _, digest, copies, text in segments:
            block.append((digest, copies, text))
            size += len(text)
        if size >= block_bytes:
            yield search_fn(block)
            block, size = [], 0
    if block:
        yield search_fn(block)


def _search_block(
    block: Sequence[tuple[bytes, int, bytes]], length: int
) -> pa.RecordBatch:
    """Return the byte range, ``low`` to ``high``, of each run of repeated windows in each segment."""
    digests, copies, texts = zip(*block)
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    # Weight windows by their segment's copy count. Positions too close to the end for a full window get zero.
    weights = np.column_stack([np.minimum(copies, 2), np.zeros_like(sizes)]).astype(
        np.uint8
    )
    extents = np.column_stack([sizes - length + 1, np.full_like(sizes, length - 1)])
    repeated = find_repeated_windows(
        np.frombuffer(b"".join(texts), np.uint8),
        weights.repeat(extents.ravel()),
        length,
    )

    extends_run = np.concatenate([[False], repeated[1:] & repeated[:-1], [False]])
    extends_run[offsets] = False
    run_starts = np.flatnonzero(repeated & ~extends_run[:-1])
    run_ends = np.flatnonzero(repeated & ~extends_run[1:])
    segment_indices = np.searchsorted(offsets, run_starts, "right") - 1
    low = run_starts - offsets[segment_indices]
    high = run_ends + length - offsets[segment_indices]
    return pa.record_batch(
        {"digest": pa.array(digests).take(segment_indices), "low": low, "high": high}
    )


def _remove_spans(
    lookup_ranges: Callable[[pa.Array], pa.Array], whole_characters: bool = False
) -> Column:
    """Return a struct column of merged ``spans`` and ``kept`` bytes. ``kept`` is null for texts without spans."""

    def strip_spans(texts: pa.Array, addresses: pa.Array) -> pa.Array:
        all_spans, all_kept = [], []
        for text, ranges in zip(texts, lookup_ranges(addresses)):
            spans = (
                _merge_ranges(*(field.to_numpy() for field in ranges.values.flatten()))
                if ranges.is_valid
                else []
            )
            data, bounds = text.as_py() or b"", [
                0,
                *(bound for span in spans for bound in span),
                None,
            ]
            parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
            if whole_characters:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            all_spans.append(spans)
            all_kept.append(b"".join(parts) if spans else None)
        columns = [
            pa.array(all_spans, pa.list_(_SPAN)),
            pa.array(all_kept, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "kept"])

    strip_spans_udf = F.arrow_udf(
        strip_spans, "spans array<struct<start: long, end: long>>, kept binary"
    )
    # Mark the UDF as nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return strip_spans_udf.asNondeterministic()("text", "address")


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent ranges. Requires at least one range."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )
