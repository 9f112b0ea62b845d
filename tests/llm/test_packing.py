"""Test best-fit packing against a brute-force bin search and check packing plan invariants."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tardywing.llm.packing import pack_best_fit, pack_documents, pack_lengths
from tardywing.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_prose,
    encode_utf8,
)

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def assert_valid_packing(pieces, capacity, conflict_cols):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.n_tokens)):
        assert piece.offset == sum(
            previous.n_tokens for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.n_tokens <= capacity
        sequences[piece.sequence_id].append(piece)
    for column in conflict_cols:
        counts = Counter(
            (piece.sequence_id, piece[column])
            for piece in pieces
            if piece[column] is not None
        )
        assert max(counts.values()) == 1


def test_best_fit_skips_tighter_bins_with_conflicts():
    placements = pack_best_fit(
        [8, 7, 6, 2], ["a", "b", "b", "a"], [None, 1, None, 1], capacity=10
    )
    bin_ids = [bin_id for bin_id, _ in placements]
    assert bin_ids[3] == bin_ids[2] and len(set(bin_ids)) == 3


@pytest.mark.parametrize("seed", range(5))
def test_assigns_each_item_to_tightest_compatible_bin(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(0, 60) for _ in range(300)]
    sources = rng.choices(["hot", "hot", "hot", *"abcdefgh", None], k=300)
    clusters = rng.choices([*range(40), None], k=300)

    def fits(item, members):
        pairs = [
            (labels[item], labels[member])
            for member in members
            for labels in (sources, clusters)
        ]
        return used_capacity(members) + sizes[item] <= 100 and not any(
            label == other and label is not None for label, other in pairs
        )

    def used_capacity(members):
        return sum(sizes[member] for member in members)

    bins, expected = [], {}
    for item in sorted(
        range(300), key=lambda item: (sources[item] != "hot", -sizes[item])
    ):
        candidates = [
            bin_id for bin_id, members in enumerate(bins) if fits(item, members)
        ]
        if not candidates:
            candidates, bins = [len(bins)], [*bins, []]
        bin_id = max(candidates, key=lambda bin_id: used_capacity(bins[bin_id]))
        expected[item] = bin_id, used_capacity(bins[bin_id])
        bins[bin_id].append(item)
    assert pack_best_fit(sizes, sources, clusters, 100) == [
        expected[item] for item in range(300)
    ]


def test_plan_is_complete_valid_efficient_and_deterministic(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.randint(1, 150), f"s{doc_id % 30}", doc_id // 3)
        for doc_id in range(1_500)
    ]
    rows += [
        (None, 5, None, None),
        (-1, None, "s1", 1),
        (-2, -4, None, 2),
        (-3, 200, "s2", 3),
        *[(-4, 9, "s3", 4)] * 9,
    ]
    items_df = create_small_df(spark, rows, ITEMS_SCHEMA).withColumns(
        {"piece": F.lit("x"), "ticket": F.lit(1), "copies": F.lit(7)}
    )
    plan = pack_lengths(items_df, capacity=100, group_size=500).collect()

    assert_valid_packing(plan, 100, ["source", "cluster"])
    expected_tokens = Counter()
    packed_tokens = Counter()
    for doc_id, size, *_ in rows:
        expected_tokens[doc_id] += max(size or 0, 0)
    for piece in plan:
        packed_tokens[piece.doc_id] += piece.n_tokens
    assert dict(packed_tokens) == dict(expected_tokens)
    assert expected_tokens.total() > 0.97 * 100 * len(
        {piece.sequence_id for piece in plan}
    )
    assert Counter(plan) == Counter(
        pack_lengths(items_df.repartition(5), capacity=100, group_size=500).collect()
    )


def test_sequence_count_equals_document_count_of_skewed_source(spark):
    rows = [
        (doc_id, 10, "hot" if doc_id % 3 == 0 else f"s{doc_id % 20}", None)
        for doc_id in range(900)
    ]
    plan = pack_lengths(
        create_small_df(spark, rows, ITEMS_SCHEMA), capacity=100, group_size=300
    ).collect()
    assert_valid_packing(plan, 100, ["source"])
    assert len({piece.sequence_id for piece in plan}) == 300


def test_pieces_concatenate_to_original_text(spark):
    rows = [
        (size, generate_prose(size, size)) for size in [1, 14, 15, 16, 17, 32, 20_000]
    ] + [(40, "a " * 16 + "a")]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS).withColumn(
        "source", F.col("doc_id") % 3
    )
    pieces = sorted(
        pack_documents(docs_df, capacity=16).collect(), key=lambda piece: piece.piece
    )
    assert_valid_packing(pieces, 16, ["source"])
    for doc_id, text in rows:
        doc_pieces = [piece for piece in pieces if piece.doc_id == doc_id]
        assert "".join(piece.text for piece in doc_pieces) == text
        assert all(
            piece.n_tokens
            == len(encode_utf8(piece.text).split()) + (piece is doc_pieces[-1])
            for piece in doc_pieces
        )
    edge_case_counts = Counter(
        (piece.doc_id, piece.text) for piece in pieces if (piece.doc_id or 0) <= 0
    )
    assert edge_case_counts == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []).withColumn("source", F.lit("s")),
            cluster="cluster",
        ).collect()
        == []
    )
