"""Check physical plans over the flight history for joins and shuffles that would be expensive at scale."""

import re

import pytest

from tardywing import plans
from tardywing.operators.pair_stats import (
    compute_daily_pair_totals,
    build_delay_histogram,
)
from tardywing.operators.weather import build_flight_facts
from tardywing.sources.datasets import read_input
from tests.support import get_physical_plan


def test_pair_totals_plan_has_no_join(spark, awkward_dir):
    assert "Join" not in get_physical_plan(
        compute_daily_pair_totals(
            build_delay_histogram(read_input(spark, awkward_dir, "flights"))
        )
    )


def test_weather_join_has_no_shuffle(spark, awkward_dir):
    facts = build_flight_facts(
        read_input(spark, awkward_dir, "flights"),
        read_input(spark, awkward_dir, "weather"),
    )
    assert "partitioning" not in get_physical_plan(facts)
