"""Test that skew-resistant operations match their standard equivalents and balance rows across partitions."""

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from tardywing.llm.frames import group_round_robin, salted_join, with_group_aggregate
from tardywing.session import temporary_settings
from tests.support import row_multiset, get_physical_plan


def test_salted_aggregate_and_join_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(3_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50)
    )
    lookup_df = spark.range(-1, 20).select(
        F.col("id").alias("key"), F.lit("found").alias("value")
    )
    totals_df = skewed_df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    )
    shuffle_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_settings):
        for salted_df, expected_df in [
            (
                with_group_aggregate(skewed_df, ["key"], "total", F.sum, F.col("id")),
                totals_df,
            ),
            (
                salted_join(skewed_df, lookup_df, "key", "left"),
                skewed_df.join(lookup_df, "key", "left"),
            ),
        ]:
            assert row_multiset(salted_df) == row_multiset(
                expected_df.select(*salted_df.columns)
            )
            assert (
                max(
                    row_multiset(
                        salted_df.select("key", F.spark_partition_id())
                    ).values()
                )
                < 400
            )


def test_round_robin_assigns_one_partition_per_group_in_one_shuffle(spark):
    groups = group_round_robin(spark.range(90), F.col("id") % 9, 9)
    sizes_df = groups.applyInArrow(
        lambda group: pa.table({"size": [len(group)]}), "size long"
    )
    assert row_multiset(sizes_df.select(F.spark_partition_id(), "size")) == {
        (partition_id, 10): 1 for partition_id in range(9)
    }
    assert get_physical_plan(sizes_df).count("Exchange") == 1
