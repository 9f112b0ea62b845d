"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Distinct fingerprints are sharded so that any two within the Hamming radius share at least one shard.
Each shard is indexed in a BK-tree of bounded size. The trees are batched into forests of a few megabytes and
broadcast through the shared folder to the tasks that probe them. Matches are merged into connected components.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardywing.llm.addresses import filter_documents_by_key
from tardywing.llm.arrays import positions_by_value
from tardywing.llm.bk_tree import BKTree, build_tree, search_tree
from tardywing.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from tardywing.llm.frames import (
    num_partitions_for,
    salted_join,
    stored,
    with_group_aggregate,
)
from tardywing.llm.shared_arrays import SharedArrays
from tardywing.llm.texts import document_key, map_texts
from tardywing.session import get_parallelism, create_scratch_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_STEP = 60_000
_SHARD_SIZE = 2_048
_LARGEST_GROUP = 16_384
_PROBES_PER_BLOCK = 256
_TREES_PER_FOREST = 64
_TASKS_PER_FOREST = 16


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the signed 64-bit ``fingerprint`` and the ``component_id`` for each row of ``docs``.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and the component ID is the
    smallest ``doc_id`` in the connected component. Texts that are null or have no words get fingerprint
    zero and are matched like any other. Duplicate rows get the same result. Rows with a null ID
    are still matched; a component containing only such rows has a null ID.
    """
    fingerprints, components = _components(docs, shingle_words, max_distance)
    labels = components.select(
        "fingerprint", F.col("first.doc_id").alias("component_id")
    )
    return salted_join(fingerprints, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ID in each :func:`near_duplicates` component, unchanged."""
    _, components = _components(docs, shingle_words, max_distance)
    return filter_documents_by_key(docs, components.select("first.key"))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are word n-grams with A-Z lowercased, including duplicates. A shorter text counts as one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_STEP):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + i : start + i + _SHINGLES_PER_STEP]
                    for i in range(width)
                )
            ),
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += (
            np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int, largest_group: int = _LARGEST_GROUP
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connectivity as all fingerprint pairs within ``max_distance``.

    ``largest_group`` limits the tree size and does not affect which distinct fingerprints are connected.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    spark = fingerprints.sparkSession
    members = _candidate_groups(fingerprints, max_distance, largest_group)
    num_shards = num_partitions_for(members.count(), _SHARD_SIZE)
    forests = SharedArrays(create_scratch_folder(spark))

    def publish_forest(table: pa.Table) -> pa.Table:
        """Publish the concatenated trees of a group of shards, and return probe blocks with their tree's offsets."""
        forest_id = table["forest"][0].as_py()
        values = table["fingerprint"].to_numpy().view(np.uint64)
        trees = [
            build_tree(values[indices])
            for _, indices in positions_by_value(table["shard"].to_numpy())
        ]
        nodes = np.concatenate([tree.fingerprints for tree in trees])
        forests.publish(
            forest_id,
            nodes=nodes,
            edges=np.concatenate([np.append(0, tree.edges) for tree in trees]),
        )
        blocks = [
            {
                "forest": forest_id,
                "root": root,
                "end": end,
                "probes": nodes[start:end][:_PROBES_PER_BLOCK].view(np.int64),
            }
            for root, end in pairwise(
                accumulate((len(tree.fingerprints) for tree in trees), initial=0)
            )
            for start in range(root, end, _PROBES_PER_BLOCK)
        ]
        return pa.Table.from_pylist(blocks)

    def probe_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = zip(
                *(batch[name].to_pylist() for name in ("forest", "root", "end"))
            )
            for (forest_id, root, end), probes in zip(locations, batch["probes"]):
                forest = forests.fetch(forest_id)
                tree = BKTree(
                    forest["nodes"][root:end], forest["edges"][root + 1 : end]
                )
                left, right = search_tree(
                    tree, probes.values.to_numpy().view(np.uint64), max_distance
                )
                yield to_star_edges(left.view(np.int64), right.view(np.int64))

    sharded_df = members.select(
        F.pmod("group", F.lit(num_shards)).alias("shard"), "fingerprint"
    )
    by_forest = sharded_df.withColumn(
        "forest", F.expr(f"shard DIV {_TREES_PER_FOREST}")
    ).groupBy("forest")
    blocks = by_forest.applyInArrow(
        publish_forest, "forest long, root long, end long, probes array<long>"
    )
    # Probing costs far more than building, especially in dense near-duplicate clusters, so salt probes across tasks.
    salt = F.pmod(F.xxhash64("probes"), F.lit(_TASKS_PER_FOREST))
    salted = blocks.repartition(
        min(num_shards, get_parallelism(spark)), "forest", salt
    ).sortWithinPartitions("forest")
    return salted.mapInArrow(probe_trees, EDGE_SCHEMA)


def _components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct fingerprint with the ``first`` document of its component."""
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")
    fingerprints = stored(
        map_texts(
            docs,
            lambda texts: [[fingerprint(text, shingle_words) for text in texts]],
            "fingerprint long",
            carry=["doc_id", document_key().alias("key")],
        )
    )
    document = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "key")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(document).alias("document"))
    )
    roots = connected_components(
        hamming_links(distinct.select("fingerprint"), max_distance)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    return fingerprints, with_group_aggregate(
        with_roots, ["root"], "first", F.min, F.col("document")
    )


def _candidate_groups(
    fingerprints: DataFrame, max_distance: int, largest_group: int
) -> DataFrame:
    """Return ``group`` and ``fingerprint`` rows where every pair within ``max_distance`` shares a bounded-size group.

    If the bits are split into ``max_distance + 1`` blocks, such a pair matches exactly on at least one block.
    Oversized groups are split again in the same way, using the bits not yet known to match.
    """
    oversized, masks, groups = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        mask_map = F.map_from_arrays(
            F.lit(masks).cast("array<long>"),
            F.lit([_widened(m, max_distance) for m in masks]),
        )
        members = oversized.select(
            "fingerprint",
            F.explode(mask_map[F.col("mask")].cast("array<long>")).alias("mask"),
        )
        members = members.withColumn(
            "agreed", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        with_sizes = stored(
            with_group_aggregate(
                members, ["mask", "agreed"], "size", F.sum, F.lit(1)
            ).where("size > 1")
        )
        needs_split = (F.col("size") > largest_group) & (
            64 - F.bit_count("mask") > max_distance
        )
        groups.append(
            with_sizes.where(~needs_split).select(
                F.xxhash64("mask", "agreed").alias("group"), "fingerprint"
            )
        )
        oversized = with_sizes.where(needs_split)
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
    return reduce(lambda acc, df: acc.union(df), groups)


def _widened(mask: int, max_distance: int) -> list[int]:
    """Split the unset bits of the signed ``mask`` into ``max_distance + 1`` blocks, and OR each with the mask."""
    unset_bits = [
        bit for bit in (1 << np.arange(64, dtype=np.int64)).tolist() if not mask & bit
    ]
    return [
        mask | sum(unset_bits[block :: max_distance + 1])
        for block in range(max_distance + 1)
    ]
