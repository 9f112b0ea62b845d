"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over integer vectors.

The inner product is not a metric, so each indexed vector is augmented with a coordinate that raises its
norm to the maximum norm M, and each query is augmented with 0. Their squared Euclidean distance is then
``|q|² + M² - 2 q·x``, so the nearest neighbours have the highest inner products (Bachrach et al., 2014).
Distances are only used for pruning, with a rounding tolerance; ranking uses the exact integer products.
"""

import heapq
from typing import NamedTuple

import numpy as np

LEAF = -1
NO_SCORE = -np.iinfo(np.int64).max

_TOLERANCE = 1e-6


class MTree(NamedTuple):
    """An M-tree stored as flat arrays. Page ``p`` holds the entries in ``pages[p]:pages[p + 1]``.

    Each entry stores a vector's row index, its distance to the page's routing vector, a child page
    and the covering radius of that subtree. Leaf entries have no child.
    """

    ids: np.ndarray
    vectors: np.ndarray
    pages: np.ndarray
    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
    """Bulk-load a tree top-down, assigning each page's vectors to the nearest sampled pivot."""
    squared_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    rng = np.random.default_rng(0)
    # Each page is (subtree rows, routing row). The list acts as a work queue and grows during iteration.
    pages = [(np.arange(len(ids)), 0)]
    entries = []
    page_offsets = [0]
    for members, parent in pages:
        if len(members) <= page_size:
            distances = np.linalg.norm(points[members] - points[parent], axis=1)
            entries += [
                (row, distance, 0.0, LEAF) for row, distance in zip(members, distances)
            ]
        else:
            pivots = rng.choice(
                members,
                min(page_size - 1, len(members) // page_size + 1),
                replace=False,
            )
            for pivot, cluster in _cluster_by_pivot(points, members, pivots):
                radius = np.linalg.norm(points[cluster] - points[pivot], axis=1).max()
                entries.append(
                    (
                        pivot,
                        np.linalg.norm(points[pivot] - points[parent]),
                        radius,
                        len(pages),
                    )
                )
                pages.append((cluster, pivot))
        page_offsets.append(len(entries))
    return MTree(
        ids, vectors.ravel(), np.array(page_offsets), *map(np.array, zip(*entries))
    )


def _cluster_by_pivot(
    points: np.ndarray, members: np.ndarray, pivots: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Group members by nearest pivot. Oversized clusters are halved so that duplicate vectors also get split."""
    nearest = (points[members] @ points[pivots].T).argmax(axis=1)
    clusters = []
    for pivot_idx, pivot in enumerate(pivots):
        cluster = members[nearest == pivot_idx]
        parts = np.array_split(cluster, 2 if 4 * len(cluster) > 3 * len(members) else 1)
        clusters += [(pivot, part) for part in parts if part.size]
    return clusters


class TopKSearch:
    """Track the top ``k`` candidates for a batch of queries across successive trees.

    ``scores`` and ``ids`` have one row per query, best first. ``computed`` counts the inner products evaluated.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0
        self._query_ids = query_ids
        self._queries = queries

    def visit(self, tree: MTree) -> None:
        """Run a best-first search, expanding the page with the smallest lower bound for any active query."""
        vectors = tree.vectors.reshape(len(tree.ids), -1)
        max_sq_norm = _squared_norms(vectors).max()
        query_sq_norms = _squared_norms(self._queries)
        offsets = query_sq_norms + max_sq_norm
        tolerances = _TOLERANCE * np.sqrt(query_sq_norms + max_sq_norm)
        # Floating point products are much faster, and exact as long as they stay below 2**53.
        dtype = (
            np.float64 if query_sq_norms.max() * max_sq_norm < 2.0**104 else np.int64
        )
        vectors = vectors.astype(dtype)
        queries = self._queries.astype(dtype)

        def to_distances(active: np.ndarray, products: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(offsets[active, None] - 2.0 * products, 0))

        def get_search_radii(active: np.ndarray) -> np.ndarray:
            return (
                to_distances(active, self.scores[active, -1:])
                + tolerances[active, None]
            )

        query_indices = np.arange(len(queries))
        queue = [
            (
                0.0,
                0,
                query_indices,
                to_distances(query_indices, queries @ vectors[:1].T)[:, 0],
            )
        ]
        while queue:
            _, page, active, dist_to_parent = heapq.heappop(queue)
            entries = np.arange(tree.pages[page], tree.pages[page + 1])
            # Use the stored parent distances to prune queries and entries before computing any products.
            lower_bounds = (
                np.abs(dist_to_parent[:, None] - tree.parent_distances[entries])
                - tree.radii[entries]
            )
            in_range = lower_bounds <= get_search_radii(active)
            active, entries = (
                active[in_range.any(axis=1)],
                entries[in_range.any(axis=0)],
            )
            if not active.size:
                continue
            products = (queries[active] @ vectors[tree.rows[entries]].T).astype(
                np.int64
            )
            self.computed += products.size
            if tree.children[entries[0]] == LEAF:
                self._offer(active, tree.ids[tree.rows[entries]], products)
                continue
            dist_to_entries = to_distances(active, products)
            lower_bounds = dist_to_entries - tree.radii[entries]
            for column, query_mask in enumerate(
                (lower_bounds <= get_search_radii(active)).T
            ):
                if query_mask.any():
                    child = int(tree.children[entries[column]])
                    min_bound = lower_bounds[query_mask, column].min()
                    heapq.heappush(
                        queue,
                        (
                            min_bound,
                            child,
                            active[query_mask],
                            dist_to_entries[query_mask, column],
                        ),
                    )

    def _offer(self, active: np.ndarray, ids: np.ndarray, products: np.ndarray) -> None:
        """Merge candidates into each active query's top k by score, breaking ties by smaller id."""
        kth_score = self.scores[active, -1:]
        kth_id = self.ids[active, -1:]
        is_better = (products > kth_score) | (products == kth_score) & (ids < kth_id)
        rows, columns = np.nonzero(is_better & (ids != self._query_ids[active, None]))
        updated_queries = np.unique(active[rows])
        k = self.scores.shape[1]
        query_indices = np.concatenate([updated_queries.repeat(k), active[rows]])
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), products[rows, columns]]
        )
        candidate_ids = np.concatenate(
            [self.ids[updated_queries].ravel(), ids[columns]]
        )
        order = np.lexsort((candidate_ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_k],
            candidate_ids[top_k],
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)
