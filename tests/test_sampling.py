"""Test that samples and splits are exactly sized, uniform and independent of partitioning."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tardywing import plans
from tardywing.operators.tally import explode_numbered_copies
from tardywing.plans.shared_sql import LABELLED
from tardywing.session import create_small_df
from tests.support import row_multiset, run_sql


def assert_uniform_sample(sample, population, size, *group_columns):
    """Assert that the sample has ``size`` rows from the population and roughly preserves group proportions."""
    sample_rows = row_multiset(sample)
    population_rows = Counter(tuple(row.values()) for row in population.to_pylist())
    assert sample_rows.total() == size
    assert sample_rows <= population_rows
    for column in group_columns:
        index = sample.columns.index(column)
        observed, group_sizes = (
            Counter(row[index] for row in rows.elements())
            for rows in (sample_rows, population_rows)
        )
        for group, group_size in group_sizes.items():
            expected = group_size * size / population_rows.total()
            assert abs(observed[group] - expected) <= 5 * math.sqrt(expected) + 3


def test_split_preserves_all_rows_and_holds_out_20_percent(spark, awkward_dir):
    population = run_sql(
        awkward_dir,
        f"WITH {LABELLED} SELECT month, dep_delay, arr_delay, target FROM labelled",
    )
    split_df = plans.split_training_rows(spark, awkward_dir)
    assert_uniform_sample(split_df.drop("side"), population, len(population))
    holdout_df = split_df.where("side = 'test'").drop("side")
    assert_uniform_sample(
        holdout_df, population, math.ceil(len(population) / 5), "month", "target"
    )


def test_exploded_copies_of_hot_row_are_distributed_across_partitions(spark):
    exploded_df = explode_numbered_copies(
        create_small_df(spark, [("hot", 100_001)], "name string, copies long"),
        run_length=500,
    )
    partition_sizes = [
        row[1] for row in exploded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 40_000
    assert tuple(
        exploded_df.agg(
            F.count("*"), F.count_distinct("copy_no"), F.max("copy_no")
        ).first()
    ) == (
        100_001,
        100_001,
        100_000,
    )
