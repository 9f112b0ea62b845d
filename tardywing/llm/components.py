"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardywing.llm.frames import num_partitions_for, salted_join, stored

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the same two columns, without nulls. Each iteration repartitions the edges by node,
    contracts each partition into stars, and points each node at its root's root (pointer jumping),
    which halves path lengths. The centre of a large star is never a grouping key, and every iteration
    is materialised.
    """
    edges = stored(edges)
    num_edges = edges.count()
    while True:
        partitioned = edges.repartition(
            num_partitions_for(num_edges, links_per_task), "node"
        )
        star_edges = stored(
            partitioned.mapInArrow(_partition_to_star_edges, EDGE_SCHEMA)
        )
        next_roots = (
            star_edges.groupBy("node")
            .agg(F.min("root").alias("onward"))
            .withColumnRenamed("node", "root")
        )
        joined = stored(salted_join(star_edges, next_roots, "root", "left"))
        num_edges, num_nodes, num_jumps = joined.agg(
            F.count("*"), F.count_distinct("node"), F.count("onward")
        ).first()
        edges = joined.select("node", F.coalesce("onward", "root").alias("root"))
        if num_edges == num_nodes and not num_jumps:
            return edges


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce a graph to stars: one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _partition_to_star_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
