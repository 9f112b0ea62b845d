"""Jobs that report on the full flight history."""

from pyspark.sql import DataFrame, SparkSession

from tardywing.operators.correlation import pearson_matrix
from tardywing.operators.flights import filter_completed, with_totals
from tardywing.operators.pair_stats import compute_merged_pair_totals, summarise_pairs
from tardywing.operators.sampling import SAMPLE_FRACTION, SEED
from tardywing.reports import monthly, punctuality, trends, weather
from tardywing.sources.datasets import overwrite_csv, read_input
from tardywing.sources.workspace import Workspace

CORRELATION_COLUMNS = ("dep_delay", "arr_delay", "total_delay", "distance", "air_time")


def monthly_pair_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact count and mean delay of same-day pairs by month and category, without sampling.

    Pairs are counted without being materialised, so the cost is linear in the number of flights. The report is
    exported as CSV.
    """
    totals = compute_merged_pair_totals(
        read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "weather")
    )
    report = monthly.in_month_order(summarise_pairs(totals, monthly.MONTH_AND_CATEGORY))
    return overwrite_csv(
        report, Workspace(spark, output_dir).path("reports", "monthly_pair_stats")
    )


def sampled_monthly_stats(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the monthly per-flight statistics from a sample.

    ``sample_rows`` is the sample size for each estimated count and mean.
    """
    return monthly.estimated_monthly_stats(
        read_input(spark, data_dir, "flights"), fraction, seed
    )


def grain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly share at flight grain and at same-day pair grain.

    A flight's departure and arrival delays are correlated, and pairing loses that correlation. The difference
    between the shares is the error introduced by treating pair-level results as flight-level results.
    """
    return monthly.flights_against_pairs(read_input(spark, data_dir, "flights"))


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's mean total delay with its season's mean to show seasonality."""
    return trends.summarise_by_season(read_input(spark, data_dir, "flights"))


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight count, mean departure delay and late departure ratio by airport and scheduled hour.

    This shows the hour at which each airport starts to fall behind schedule.
    """
    return trends.summarise_by_departure_hour(read_input(spark, data_dir, "flights"))


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's daily mean total delay with 7-day and 28-day rolling averages.

    Windows are measured in calendar days, and all flights in a window are weighted equally.
    """
    return trends.summarise_by_day(read_input(spark, data_dir, "flights"))


def year_over_year_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's monthly mean delay year over year to control for seasonality."""
    return trends.compare_year_over_year(read_input(spark, data_dir, "flights"))


def correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the Pearson correlation matrix of the delays, total delay, distance and air time as CSV.

    Each coefficient uses the flights where both values are present, and is null if either has zero variance.
    """
    matrix = pearson_matrix(
        with_totals(filter_completed(read_input(spark, data_dir, "flights"))),
        CORRELATION_COLUMNS,
    )
    return overwrite_csv(
        matrix, Workspace(spark, output_dir).path("reports", "correlation_matrix")
    )


def weather_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each weather measure and compute the mean delay and late ratio per bin.

    Binning reveals nonlinear effects that correlation misses, such as delays at both low and high temperatures.
    """
    return weather.summarise_delay_by_band(
        read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "weather")
    )


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each of the five weather measures with departure, arrival and total delay."""
    return weather.compute_delay_correlations(
        read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "weather")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by carrier, departure status and arrival status to show in-flight delay recovery.

    ``share`` is relative to the carrier's flights with the same departure status, and ``avg_gain`` is the mean
    of departure delay minus arrival delay.
    """
    return punctuality.compute_status_transitions(
        read_input(spark, data_dir, "flights")
    )


def carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers within each year by late flight ratio, lowest first."""
    return punctuality.rank_carriers(read_input(spark, data_dir, "flights"))


def worst_routes(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes per year by total delay minutes of late flights.

    Summing minutes ranks busy routes with frequent delays above low-volume routes with a single outlier.
    """
    return punctuality.find_costliest_routes(
        read_input(spark, data_dir, "flights"), top_n
    )


def delay_dashboard_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute the dashboard cube, so that any filter on year, carrier and origin is a single-row lookup.

    The flags ``all_years``, ``all_carriers`` and ``all_origins`` indicate which dimensions are rolled up.
    """
    cube = punctuality.build_dashboard_cube(read_input(spark, data_dir, "flights"))
    return Workspace(spark, output_dir).write("dashboard_totals", cube)


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum of each origin's long-tailed total delay distribution."""
    return punctuality.compute_airport_percentiles(
        read_input(spark, data_dir, "flights")
    )


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of total delay per route and carrier in a single shuffle.

    Each value is an observed delay, with a rank error of at most 0.05% of the group size.
    """
    return punctuality.estimate_route_percentiles(
        read_input(spark, data_dir, "flights")
    )


def approx_late_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of routes and aircraft with a late flight, to show how widespread delays are.

    Returns monthly estimates, plus yearly rollup rows where month is null.
    """
    return punctuality.estimate_late_distinct_counts(
        read_input(spark, data_dir, "flights")
    )
