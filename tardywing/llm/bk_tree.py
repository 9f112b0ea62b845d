"""A BK-tree over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched level by level."""

from typing import NamedTuple

import numpy as np

_DISTANCES = 65


class BKTree(NamedTuple):
    """BK-tree stored as node fingerprints in breadth-first order and the incoming edge of each non-root node.

    An edge is encoded as ``parent * 65 + distance``, using the Hamming distance between child and parent.
    Edges are sorted, so a node's children within a distance range are contiguous.
    """

    fingerprints: np.ndarray
    edges: np.ndarray


def build_tree(fingerprints: np.ndarray) -> BKTree:
    """Build a BK-tree from a non-empty array of unsigned fingerprints, dropping duplicates."""
    pending = np.random.default_rng(0).permutation(np.unique(fingerprints))
    nodes = pending[:1]
    edges = np.empty(0, np.int64)
    pending = pending[1:]
    parent_indices = np.zeros(len(pending), np.int64)
    while pending.size:
        candidate_edges = parent_indices * _DISTANCES + np.bitwise_count(
            pending ^ nodes[parent_indices]
        )
        # The first fingerprint for each edge becomes the child node; the rest are inserted into its subtree.
        new_edges, first_indices, child_offsets = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        parent_indices = np.delete(len(nodes) + child_offsets, first_indices)
        nodes = np.append(nodes, pending[first_indices])
        edges = np.append(edges, new_edges)
        pending = np.delete(pending, first_indices)
    return BKTree(nodes, edges)


def search_tree(
    tree: BKTree, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (query, fingerprint) pairs within Hamming distance ``radius``, as two parallel arrays.

    By the triangle inequality, a query at distance d from a node can only match in subtrees whose
    edge distance is in [d - radius, d + radius], so all other subtrees are pruned.
    """
    node_indices = np.zeros(len(queries), np.int64)
    matched_queries = [queries[:0]]
    matched_fingerprints = [queries[:0]]
    while queries.size:
        distances = np.bitwise_count(queries ^ tree.fingerprints[node_indices]).astype(
            np.int64
        )
        match_indices = np.flatnonzero(distances <= radius)
        matched_queries.append(queries[match_indices])
        matched_fingerprints.append(tree.fingerprints[node_indices[match_indices]])
        start = np.searchsorted(
            tree.edges, node_indices * _DISTANCES + np.maximum(distances - radius, 0)
        )
        end = np.searchsorted(
            tree.edges,
            node_indices * _DISTANCES + np.minimum(distances + radius + 1, _DISTANCES),
        )
        child_counts = end - start
        queries = np.repeat(queries, child_counts)
        node_indices = np.repeat(
            end - np.cumsum(child_counts), child_counts
        ) + np.arange(1, len(queries) + 1)
    return np.concatenate(matched_queries), np.concatenate(matched_fingerprints)
