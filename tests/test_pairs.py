"""Test same-day pair aggregates against independently computed results."""

import math
import random
from unittest.mock import patch

import pytest
from tardywing.operators.pair_stats import compute_merged_pair_totals
from tardywing.sources.datasets import read_input


def test_counts_trillion_same_day_pairs_without_materialising_them(spark, awkward_dir):
    flights = spark.range(1_000_000).selectExpr(
        "1999 AS year",
        "1 AS month",
        "1 AS day",
        "double(id % 1000) AS dep_delay",
        "double(-(id % 1000)) AS arr_delay",
    )

    totals = compute_merged_pair_totals(
        flights, read_input(spark, awkward_dir, "weather")
    )

    # There are 1000 - |t| delay combinations that sum to t, and each occurs a million times.
    delay_ranges = {
        "early": range(-999, 0),
        "on_time": range(16),
        "late": range(16, 1000),
    }
    expected = {
        name: sum(1000 - abs(delay) for delay in delays) * 10**6
        for name, delays in delay_ranges.items()
    }
    assert dict(totals.select("delay_category", "pairs").collect()) == expected
