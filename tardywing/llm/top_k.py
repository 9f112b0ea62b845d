"""Exact top-k inner product search over sharded M-trees.

Each vector is indexed once, in a tree of bounded size stored in the shared folder. Each block of
queries searches a group of trees, reusing its running top-k from one tree to the next so that later
trees are pruned more aggressively. The results from all groups are then merged.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardywing.llm.frames import num_partitions_for, stored
from tardywing.llm.m_tree import NO_SCORE, MTree, TopKSearch, build_tree
from tardywing.llm.shared_arrays import SharedArrays
from tardywing.session import get_parallelism, create_scratch_folder

_QUERIES_PER_BLOCK = 512
_TREES_PER_GROUP = 256
_TASKS_PER_CORE = 16
_MATCH_SCHEMA = "query_id long, query_key long, vec_id long, score long"


def quantise(
    embeddings: DataFrame, scale: float, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x). Null or non-finite components become null."""
    values = F.col(column).cast("array<double>")
    vector = F.transform(
        values, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * scale))
    )
    return embeddings.select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tree_size: int = 8_192,
    page_size: int = 64,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. The score is the exact inner product, ties
    go to the smaller ID, and a query never matches its own ID. Rows with a null ID, vector or component
    are ignored. Duplicate rows count once, but different vectors with the same ID are treated as separate
    rows. Short vectors are zero-padded. Raises ``OverflowError`` if an inner product might not fit in 64 bits.

    ``tree_size`` is the number of vectors per tree and ``page_size`` the number of entries per node. They affect
    performance, not the result.
    """
    if k < 1 or page_size < 2:
        raise ValueError("k must be at least 1, and the page size at least 2")
    spark = candidates.sparkSession
    queries = _distinct_valid_vectors(queries)
    candidates = _distinct_valid_vectors(candidates)
    counts, dims, squared_norms = zip(_vector_stats(queries), _vector_stats(candidates))
    if squared_norms[0] * squared_norms[1] >= 2.0**124:
        raise OverflowError("the vectors are too long for 64-bit inner products")
    num_blocks = num_partitions_for(counts[0], _QUERIES_PER_BLOCK)
    num_shards = num_partitions_for(counts[1], tree_size)
    dim = max(*dims, 1)
    # Each group adds k rows per query to the merge, so use large groups unless that would leave cores idle.
    num_groups = min(
        num_shards,
        max(
            num_partitions_for(num_shards, _TREES_PER_GROUP),
            num_partitions_for(get_parallelism(spark), num_blocks),
        ),
    )
    trees = _publish_trees(candidates, num_shards, dim, page_size)

    def search_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, group_id in zip(batch["queries"], batch["group"].to_pylist()):
                ids, keys, vectors = block.values.flatten()
                top_k = TopKSearch(ids.to_numpy(), _to_matrix(vectors, dim), k)
                for tree in map(trees.fetch, range(group_id, num_shards, num_groups)):
                    if tree["ids"].size:
                        top_k.visit(MTree(**tree))
                rows, ranks = np.nonzero(top_k.scores != NO_SCORE)
                columns = [
                    ids.take(rows),
                    keys.take(rows),
                    top_k.ids[rows, ranks],
                    top_k.scores[rows, ranks],
                ]
                yield pa.record_batch(
                    columns, names=["query_id", "query_key", "vec_id", "score"]
                )

    searches = (
        queries.groupBy(F.pmod("key", F.lit(num_blocks)).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "key", "vector")).alias("queries"))
        .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1))))
        .repartition(
            min(num_blocks * num_groups, _TASKS_PER_CORE * get_parallelism(spark)),
            "block",
            "group",
        )
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked_df = searches.mapInArrow(search_trees, _MATCH_SCHEMA).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked_df.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _publish_trees(
    candidates: DataFrame, num_shards: int, dim: int, page_size: int
) -> SharedArrays:
    """Build and publish one M-tree per shard. Empty shards are published too, so a missing tree is always an error."""
    spark = candidates.sparkSession
    trees = SharedArrays(create_scratch_folder(spark))

    def publish_tree(group: pa.Table) -> pa.Table:
        rows = group.drop_null()
        ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows["vector"].combine_chunks(), dim)
        arrays = (
            build_tree(ids, vectors, page_size)._asdict() if ids.size else {"ids": ids}
        )
        trees.publish(group["shard"][0].as_py(), **arrays)
        return group.select(["shard"]).slice(0, 1)

    sharded_df = candidates.withColumn("shard", F.pmod("key", F.lit(num_shards)))
    all_shards = sharded_df.unionByName(
        spark.range(num_shards, numPartitions=1).toDF("shard"), allowMissingColumns=True
    )
    all_shards.groupBy("shard").applyInArrow(publish_tree, "shard long").write.format(
        "noop"
    ).mode("append").save()
    return trees


def _distinct_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop rows containing nulls, deduplicate, and add a row hash as ``key``."""
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return stored(valid_df.distinct().withColumn("key", F.xxhash64("vec_id", "vector")))


def _vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum squared norm."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, max_dim, max_squared_norm = df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    return count, max_dim or 0, max_squared_norm or 0.0


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
