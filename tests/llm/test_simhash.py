"""Test SimHash fingerprints, BK-trees and connected components against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tardywing.llm import simhash
from tardywing.llm.bk_tree import build_tree, search_tree
from tardywing.llm.components import EDGE_SCHEMA, connected_components
from tardywing.session import create_small_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_prose,
    encode_utf8,
)
from tests.support import row_multiset


def to_signed_int64(value):
    return int.from_bytes(value.to_bytes(8), signed=True)


def reference_fingerprint(text):
    words = encode_utf8(text).lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hash_counts = Counter(
        xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))
    )


def find_pairs_within_radius(values, radius):
    return [
        (left, right)
        for left, right in combinations(values, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_clustered_fingerprints(seed, size):
    """Generate unsigned fingerprints, each within a small Hamming distance of one of three cluster centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(size)
    )
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


ROWS = [
    (doc_id, generate_prose(doc_id % 7, 400) + f" edit{doc_id % 40}" * (doc_id % 5))
    for doc_id in range(120)
] + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="module")
def components():
    """Return each row with its fingerprint and its component's canonical row (lowest ID, nulls last)."""
    fingerprints = {row: reference_fingerprint(row[1]) for row in ROWS}
    clusters = reference_connected_components(
        fingerprints.values(), find_pairs_within_radius(set(fingerprints.values()), 2)
    )
    assert max(map(len, clusters.values())) > 3
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0))
    return [
        (
            row,
            fingerprints[row],
            next(
                candidate
                for candidate in sorted_rows
                if fingerprints[candidate] in clusters[fingerprints[row]]
            ),
        )
        for row in ROWS
    ]


def test_components_match_pairwise_reference(spark, components):
    expected = Counter(
        (row[0], fingerprint, canonical_row[0])
        for row, fingerprint, canonical_row in components
    )
    assert (
        row_multiset(simhash.near_duplicates(create_documents_df(spark, ROWS)))
        == expected
    )


def test_deduplication_keeps_one_unchanged_row_per_component(spark, components):
    expected = Counter(
        {
            (*canonical_row, *CONFLICTING_COLUMN_NAMES)
            for *_, canonical_row in components
        }
    )
    assert (
        row_multiset(simhash.drop_near_duplicates(create_documents_df(spark, ROWS)))
        == expected
    )


def test_empty_input_returns_no_components(spark):
    assert simhash.near_duplicates(create_documents_df(spark, [])).collect() == []


def test_fingerprint_does_not_truncate_long_text():
    text = generate_prose(1, 300) * 220 + generate_prose(2, 300) * 260
    assert simhash.fingerprint(encode_utf8(text)) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    indexed = generate_clustered_fingerprints(1, 600)
    queries = generate_clustered_fingerprints(2, 200)
    matches = search_tree(
        build_tree(np.array(indexed * 2, np.uint64)),
        np.array(queries, np.uint64),
        radius,
    )
    expected = [
        (query, value)
        for query in queries
        for value in indexed
        if (query ^ value).bit_count() <= radius
    ]
    assert sorted(zip(*(column.tolist() for column in matches))) == expected


def test_splitting_skewed_groups_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_SHARD_SIZE", 50)
    monkeypatch.setattr(simhash, "_TREES_PER_FOREST", 5)
    values = [
        to_signed_int64(value) for value in generate_clustered_fingerprints(3, 900)
    ]
    fingerprints_df = create_small_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.hamming_links(fingerprints_df, 2, largest_group=45).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, find_pairs_within_radius(values, 2))


def test_components_are_merged_across_tasks(spark):
    chain = random.Random(4).sample(range(-50, 50), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, leaf) for leaf in range(900, 990)),
        (7_000, 7_000),
        (1_000, 900),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        create_small_df(spark, edges, EDGE_SCHEMA), links_per_task=40
    )
    assert row_multiset(actual_df) == Counter(
        (node, min(members))
        for node, members in expected.items()
        if node != min(members)
    )
