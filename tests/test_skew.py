"""Test that skew-aware joins and shuffles match their standard equivalents and split hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tardywing.operators.clustering import cluster_by
from tardywing.operators.joins import (
    join_null_safe,
    lookup_join,
    salted_join,
    size_in_bytes,
    tiled_join,
)
from tardywing.session import create_small_df, temporary_settings
from tests.support import row_multiset, get_physical_plan


def create_skewed_df(spark, num_rows, id_column):
    """Create a DataFrame in which half of the rows have a null key."""
    key = F.when(F.col("id") % 2 == 0, F.col("id") % 14)
    return spark.range(num_rows, numPartitions=4).select(
        key.alias("key"), F.col("id").alias(id_column)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_falls_back_to_salting_above_broadcast_threshold(spark, how):
    skewed_df = create_skewed_df(spark, 100, "id")
    lookup_df = create_small_df(
        spark, [(None, "a"), (2, "b"), (2, "c"), (99, "d")], "key long, name string"
    )

    broadcast_df, salted_df = (
        lookup_join(skewed_df, lookup_df, ["key"], how, threshold)
        for threshold in (1_000, 10)
    )

    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert (
        row_multiset(salted_df)
        == row_multiset(broadcast_df)
        == row_multiset(join_null_safe(skewed_df, lookup_df, ["key"], how))
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_standard_join_and_distributes_hot_key(spark, how):
    skewed_df = create_skewed_df(spark, 2_000, "id")
    lookup_df = create_small_df(
        spark, [(None, "a"), (2, "b"), (2, "c")], "key long, x string"
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_settings):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
        assert row_multiset(joined_df) == row_multiset(
            join_null_safe(skewed_df, lookup_df, ["key"], how)
        )
        assert (
            max(
                row_multiset(
                    joined_df.where("key IS NULL").select(F.spark_partition_id())
                ).values()
            )
            < 400
        )


def test_size_in_bytes_accounts_for_long_strings(spark):
    assert (
        size_in_bytes(
            create_small_df(
                spark, [(1, "x" * 1_000), (2, None)], "key int, text string"
            )
        )
        == 1_032
    )


def test_tiled_join_matches_standard_join_and_distributes_hot_key(spark):
    left_df = create_skewed_df(spark, 400, "a")
    right_df = create_skewed_df(spark, 300, "b")

    joined_df = tiled_join(left_df, right_df, ["key"], tile_side=16)

    assert row_multiset(joined_df) == row_multiset(
        join_null_safe(left_df, right_df, ["key"])
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_clustering_colocates_small_groups_and_splits_hot_key(spark):
    skewed_df = create_skewed_df(spark, 200_000, "id")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        clustered_df = cluster_by(skewed_df, ["key"], sized_like=skewed_df).withColumn(
            "task", F.spark_partition_id()
        )
        partitions_per_key = dict(
            clustered_df.groupBy("key").agg(F.count_distinct("task")).collect()
        )
    assert partitions_per_key.pop(None) > 1
    assert set(partitions_per_key.values()) == {1}
