"""Best-fit packing of documents into training sequences, with conflict constraints (Ding et al., 2024).

Documents are only split if they exceed the sequence length. Pieces from the same source or duplicate
cluster must not share a sequence, since a model would learn to copy from its context. Pieces are
hash-partitioned into groups of bounded size, so each group reflects the corpus's distribution of
sources and lengths, and the groups are packed independently.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardywing.llm.addresses import with_row_address, publish_row_lookup
from tardywing.llm.frames import num_partitions_for, stored
from tardywing.llm.texts import (
    WHITESPACE_TRANSLATION,
    TextBlock,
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

SEQUENCE_LENGTH = 2_048

_GROUP_SIZE = 8_192
_PLACEMENT_SCHEMA = "sequence_id long, offset long"
_PIECE_COLUMNS = ("sequence_id", "offset", "doc_id", "piece", "n_tokens", "source")


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int]]:
    """Return the bin and offset of each item. A ``None`` source or cluster never conflicts.

    Open bins are sorted by remaining capacity, and each tracks its sources and clusters in two bitmasks.
    An item goes to the first bin with enough space and no conflict, or to a new bin if there is none.
    Items are placed in descending size order, except that those with the most frequent source or cluster
    go first: each needs its own bin anyway, which the remaining items can then fill.
    """
    source_masks = _label_bitmasks(sources)
    cluster_masks = _label_bitmasks(clusters)
    seed_items = max(
        (_items_with_most_common_bit(masks) for masks in (source_masks, cluster_masks)),
        key=len,
    )
    open_bins: list[tuple[int, int]] = []
    bin_sources = []
    bin_clusters = []
    placements = [(0, 0)] * len(sizes)
    for item in sorted(
        range(len(sizes)), key=lambda item: (item not in seed_items, -sizes[item])
    ):
        source = source_masks[item]
        cluster = cluster_masks[item]
        search_start = (
            len(open_bins)
            if item in seed_items
            else bisect_left(open_bins, (sizes[item], 0))
        )
        for i in range(search_start, len(open_bins)):
            free_space, bin_id = open_bins[i]
            if not (bin_sources[bin_id] & source or bin_clusters[bin_id] & cluster):
                del open_bins[i]
                break
        else:
            free_space, bin_id = capacity, len(bin_sources)
            bin_sources.append(0)
            bin_clusters.append(0)
        bin_sources[bin_id] |= source
        bin_clusters[bin_id] |= cluster
        placements[item] = bin_id, capacity - free_space
        insort(open_bins, (free_space - sizes[item], bin_id))
    return placements


def pack_lengths(
    items_df: DataFrame, capacity: int = SEQUENCE_LENGTH, group_size: int = _GROUP_SIZE
) -> DataFrame:
    """Plan sequences of ``capacity`` tokens for rows of ``doc_id``, ``n_tokens``, ``source`` and ``cluster``.

    The result has one row per piece: ``sequence_id``, ``offset``, ``doc_id``, ``piece`` (zero-based),
    ``n_tokens``, ``source`` and ``cluster``. Every piece of a document except the last fills a whole sequence.

    A null source or cluster never conflicts. A null, zero or negative length produces one empty piece.
    Duplicate rows are all packed, and ids may be null. Ties are broken by row values, so the plan does
    not depend on the partitioning.
    """
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    numbered_df = explode_numbered_copies(
        count_by_row(items_df.select("doc_id", length, "source", "cluster"))
    )
    return _pack(numbered_df, capacity, group_size).select(*_PIECE_COLUMNS, "cluster")


def pack_documents(
    docs: DataFrame, cluster: str | None = None, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents, returning the :func:`pack_lengths` columns except ``cluster``, plus each piece's ``text``.

    ``docs`` must also have a ``source`` column. ``cluster`` names the duplicate cluster column and defaults
    to the text itself. Tokens are defined as in :func:`count_tokens`. A document's pieces concatenate to its
    exact text, and a null text becomes an empty piece. Only lengths are shuffled, so pieces are returned
    in document order; sort by ``sequence_id`` and ``offset`` to read the sequences.
    """
    cluster_hash = (
        F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster))
        if cluster
        else F.xxhash64(text_bytes())
    )
    texts_df = with_row_address(
        docs,
        "doc_id",
        "source",
        cluster_hash.alias("cluster"),
        text_bytes().alias("text"),
    )
    items_df = stored(
        count_tokens(
            texts_df,
            "address",
            "doc_id",
            "source",
            "cluster",
            document_key().alias("key"),
        )
    )
    plan_df = _pack(_number_duplicates(items_df), capacity, _GROUP_SIZE)
    placements_df = plan_df.groupBy("address").agg(
        F.collect_list(F.struct(*_PIECE_COLUMNS)).alias("finding")
    )
    get_placements = publish_row_lookup(texts_df, placements_df)

    def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(
            batch.append_column("places", get_placements(batch["address"]))
            for batch in batches
        ):
            pieces = pa.RecordBatch.from_struct_array(chunk["places"].flatten())
            parts = [_split_text(text, capacity) for text in chunk["text"].to_pylist()]
            indices = zip(
                chunk["places"].value_parent_indices().to_pylist(),
                pieces["piece"].to_pylist(),
            )
            yield pieces.append_column(
                "text",
                pa.array([parts[row][piece] for row, piece in indices], pa.binary()),
            )

    schema = plan_df.select(
        *_PIECE_COLUMNS, F.lit(None).cast("binary").alias("text")
    ).schema
    return (
        texts_df.select("address", "text")
        .mapInArrow(split_texts, schema)
        .withColumn("text", F.col("text").cast("string"))
    )


def count_tokens(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and ``n_tokens``: the word count (split on ASCII whitespace) plus one end token."""

    def count_batch(texts: Sequence[bytes]) -> list[np.ndarray]:
        return [np.diff(TextBlock(texts, WHITESPACE_TRANSLATION).word_bounds) + 1]

    return map_texts(docs, count_batch, "n_tokens long", passthrough_cols)


def _number_duplicates(items_df: DataFrame) -> DataFrame:
    """Number rows that differ only by address, starting at 0. Ranking per block bounds the window partition size."""
    item = F.struct(*items_df.drop("address").columns).alias("item")
    block_window = Window.partitionBy("item", "block").orderBy("address.position")
    ranked_df = items_df.select(item, "address", "address.block").withColumn(
        "rank", F.row_number().over(block_window)
    )
    running_count = F.sum("count").over(Window.partitionBy("item").orderBy("block"))
    block_counts_df = (
        items_df.groupBy(item, "address.block")
        .count()
        .withColumn("so_far", running_count)
    )
    copy_no = (F.col("so_far") - F.col("rank")).alias(COPY_NO_COLUMN)
    return ranked_df.join(block_counts_df, ["item", "block"]).select(
        "item.*", copy_no, "address"
    )


def _pack(items_df: DataFrame, capacity: int, group_size: int) -> DataFrame:
    """Split distinct items into pieces and pack them. All columns are kept; ``address`` does not affect placement."""
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    length, piece = F.col("n_tokens"), F.col("piece")
    piece_indices = F.sequence(
        F.lit(0).cast("long"), F.greatest(F.ceil(length / capacity) - 1, F.lit(0))
    )
    pieces_df = items_df.withColumn("piece", F.explode(piece_indices))
    pieces_df = pieces_df.withColumn(
        "ticket", F.xxhash64(*pieces_df.drop("address").columns)
    )
    pieces_df = stored(
        pieces_df.withColumn(
            "n_tokens", F.least(length - piece * capacity, F.lit(capacity))
        )
    )

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("ticket")
        placements = pack_best_fit(
            *(rows[name].to_pylist() for name in ("n_tokens", "source", "cluster")),
            capacity,
        )
        bins, offsets = np.array(placements).T
        sequence_ids = (rows["group"][0].as_py() << 32) + bins
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    grouped_df = pieces_df.withColumn(
        "group",
        F.pmod("ticket", F.lit(num_partitions_for(pieces_df.count(), group_size))),
    )
    return grouped_df.groupBy("group").applyInArrow(
        pack_group, f"{grouped_df.schema.toDDL()}, {_PLACEMENT_SCHEMA}"
    )


def _label_bitmasks(labels: Sequence[Hashable]) -> list[int]:
    """Map each label to a single-bit mask. Labels that occur only once map to 0, which keeps the masks small."""
    repeated_labels = [
        label
        for label, count in Counter(labels).items()
        if count > 1 and label is not None
    ]
    masks = {label: 1 << i for i, label in enumerate(repeated_labels)}
    return [masks.get(label, 0) for label in labels]


def _items_with_most_common_bit(masks: Sequence[int]) -> set[int]:
    """Return the indices of the items with the most frequent non-zero mask."""
    most_common = [mask for mask, _ in Counter(filter(None, masks)).most_common(1)]
    return {item for item, mask in enumerate(masks) if mask in most_common}


def _split_text(text: bytes, capacity: int) -> list[bytes]:
    """Split the text every ``capacity`` words, adding an empty part in case the end token needs its own piece."""
    if len(text) < 2 * capacity:
        return [text, b""]
    in_word = np.frombuffer(
        (b" " + text).translate(WHITESPACE_TRANSLATION), np.uint8
    ) != ord(" ")
    split_offsets = np.flatnonzero(in_word[1:] & ~in_word[:-1])[
        capacity::capacity
    ].tolist()
    return [
        text[start:end]
        for start, end in pairwise([0, *split_offsets, len(text), len(text)])
    ]
