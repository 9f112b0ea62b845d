"""Test that approximate reports match the exact results within their error bounds."""

import math

from tardywing import plans
from tardywing.plans.shared_sql import COMPLETED
from tests.support import run_sql


def query_exact_results(data_dir, sql, num_key_columns):
    rows = [
        tuple(row.values())
        for row in run_sql(data_dir, f"WITH {COMPLETED} {sql}").to_pylist()
    ]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_sampled_monthly_stats_are_within_error_bounds(spark, simulated_dir):
    sql = """
        SELECT month, delay_category, count(*), avg(total_delay), stddev_pop(total_delay) FROM completed GROUP BY ALL
    """
    exact_results = query_exact_results(simulated_dir, sql, 2)
    estimates = {
        row[:2]: row
        for row in plans.sampled_monthly_stats(spark, simulated_dir).collect()
    }

    assert sum(row.sample_rows for row in estimates.values()) == round(
        sum(n for n, _, _ in exact_results.values()) / 10
    )
    assert all(key in estimates for key, (n, _, _) in exact_results.items() if n >= 200)
    for key, row in estimates.items():
        n, mean, stddev = exact_results[key]
        assert row.est_flights == 10 * row.sample_rows
        assert abs(row.est_flights - n) <= 15 * math.sqrt(n) + 30
        assert row.sample_rows < 100 or abs(
            row.est_avg_delay - mean
        ) <= 6 * stddev / math.sqrt(row.sample_rows)


def test_route_percentiles_are_within_rank_error_bound(spark, simulated_dir):
    sql = "SELECT origin, dest, carrier, list(total_delay ORDER BY total_delay) FROM completed GROUP BY ALL"
    exact_results = query_exact_results(simulated_dir, sql, 3)
    estimates = plans.approx_route_percentiles(spark, simulated_dir).collect()

    assert len(estimates) == len(exact_results)
    for row in estimates:
        (delays,) = exact_results[row[:3]]
        assert row.flights == len(delays)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank for rank, delay in enumerate(delays, start=1) if delay == value
            ]
            assert (
                min(abs(rank - quantile * len(delays)) for rank in ranks)
                <= 0.005 * len(delays) + 1
            )


def test_late_flight_distinct_counts_are_within_five_percent(spark, awkward_dir):
    sql = """
        SELECT year, month, count(*), count(DISTINCT origin || '>' || dest), count(DISTINCT tailnum)
        FROM completed WHERE total_delay > 15 AND year IS NOT NULL AND month BETWEEN 1 AND 12
        GROUP BY GROUPING SETS ((year, month), (year))
    """
    exact_results = query_exact_results(awkward_dir, sql, 2)
    estimates = plans.approx_late_reach(spark, awkward_dir).collect()

    assert len(estimates) == len(exact_results)
    for row in estimates:
        late_flights, routes, aircraft = exact_results[row[:2]]
        assert row.late_flights == late_flights
        assert abs(row.routes - routes) <= 0.05 * routes
        assert abs(row.aircraft - aircraft) <= 0.05 * aircraft
