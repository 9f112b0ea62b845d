"""Test reports against hand-computed results for a six-flight dataset."""

import pytest

from tardywing import plans
from tests.support import NAN, row_multiset, flight, write_tables

# The total delays are -10, 20, 50, 15 and 0; the last flight has no total because its arrival delay is NaN.
FLIGHTS = [
    flight(-4.0, -6.0, year=2021, month=1),
    flight(10.0, 10.0, month=1),
    flight(30.0, 20.0, month=12, origin="CCC"),
    flight(20.0, -5.0, month=7),
    flight(0.0, 0.0, month=7, carrier="BB2"),
    flight(500.0, NAN, month=7, carrier="BB2"),
]

EXPECTED = {
    plans.seasonal_trend: [
        (1, "winter", 2, 5, 20),
        (12, "winter", 1, 50, 20),
        (7, "summer", 2, 7.5, 7.5),
    ],
    plans.carrier_punctuality: [
        (2021, "AA1", 1, 1, 0, 0, 0, -10, 1),
        (2022, "AA1", 3, 0, 1, 2, 2 / 3, 85 / 3, 2),
        (2022, "BB2", 1, 0, 1, 0, 0, 0, 1),
    ],
    plans.status_transitions: [
        ("AA1", "early", "early", 1, 1, 2),
        ("AA1", "on_time", "on_time", 1, 1, 0),
        ("AA1", "late", "late", 1, 0.5, 10),
        ("AA1", "late", "early", 1, 0.5, 25),
        ("BB2", "on_time", "on_time", 1, 1, 0),
    ],
    plans.delay_percentiles: [("AAA", 4, 0, 20, 20, 20), ("CCC", 1, 50, 50, 50, 50)],
    plans.year_over_year_delay: [
        ("AA1", 2021, 1, 1, -10, None, None),
        ("AA1", 2022, 1, 1, 20, -10, 30),
        ("AA1", 2022, 7, 1, 15, None, None),
        ("AA1", 2022, 12, 1, 50, None, None),
        ("BB2", 2022, 7, 1, 0, None, None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_computed_results(spark, tmp_path, job):
    assert row_multiset(
        job(spark, write_tables(tmp_path, flights=FLIGHTS))
    ) == dict.fromkeys(EXPECTED[job], 1)
