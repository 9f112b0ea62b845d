"""Test M-tree top-k search against brute-force pairwise scoring."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tardywing.llm.m_tree import TopKSearch, build_tree
from tardywing.llm.top_k import quantise, top_inner_products
from tardywing.session import create_small_df
from tests.support import NAN, row_multiset

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        other_vectors = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in other_vectors
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def run_search(vectors, query_ids, k, page_size):
    search = TopKSearch(query_ids, vectors[query_ids], k)
    search.visit(build_tree(np.arange(len(vectors)), vectors, page_size))
    rows = list(enumerate(vectors.tolist()))
    expected = brute_force_top_k([rows[query_id] for query_id in query_ids], rows, k)
    assert list(zip(search.ids.ravel(), search.scores.ravel())) == [
        (vec_id, score) for *_, vec_id, score in expected
    ]
    return search


@pytest.mark.parametrize(
    "largest, width, page_size", [(1, 2, 2), (3, 4, 8), (40, 30, 64), (10**9, 3, 4)]
)
def test_m_tree_ranking_is_exact_with_ties_and_large_values(largest, width, page_size):
    vectors = np.random.default_rng(width).integers(-largest, largest + 1, (600, width))
    vectors[::3] = vectors[0]
    run_search(vectors, np.arange(0, 600, 20), k=10, page_size=page_size)


def test_pruning_skips_most_inner_products_on_clustered_data():
    rng = np.random.default_rng(1)
    vectors = rng.choice([-100, 100], (30, 16))[np.arange(3_000) % 30] + rng.integers(
        -3, 4, (3_000, 16)
    )
    assert (
        run_search(vectors, np.arange(0, 300, 30), k=5, page_size=32).computed
        < 0.25 * 10 * 3_000
    )


def test_sharded_search_matches_brute_force_on_edge_cases(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-4, 5, (700, 5)).tolist()))
    rows += [(-20, []), (-1, [9]), (-40, [0] * 5), (-2, [1] * 7)]
    invalid_rows = [(None, [9] * 5), (800, None), (820, [9, None, 9, 9, 9])]
    vectors_df = create_small_df(
        spark, rows + rows[:30] + invalid_rows, VECTORS_SCHEMA
    ).withColumns({"key": F.lit(1), "rank": F.lit("x")})
    actual_df = top_inner_products(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, k=7, tree_size=60, page_size=4
    )
    assert row_multiset(actual_df) == Counter(
        brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 7)
    )


def test_returns_fewer_than_k_results_with_few_or_no_candidates(spark):
    pair_df = create_small_df(spark, [(0, [1, 2]), (1, [-3, 1])], VECTORS_SCHEMA)
    empty_df = create_small_df(spark, [], VECTORS_SCHEMA)
    assert sorted(top_inner_products(pair_df, pair_df, k=5).collect()) == [
        (0, 1, 1, -1),
        (1, 1, 0, -1),
    ]
    assert (
        top_inner_products(pair_df, empty_df, k=5).collect()
        == top_inner_products(empty_df, empty_df, k=5).collect()
        == []
    )


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = [(1, [0.5, -0.01]), (2, [NAN, float("-inf"), None]), (3, None)]
    quantised_df = quantise(
        create_small_df(spark, rows, "vec_id long, embedding array<float>"), 64
    )
    assert quantised_df.collect() == [(1, [32, -1]), (2, [None] * 3), (3, None)]
