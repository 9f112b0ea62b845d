"""Hourly, daily, seasonal and year-over-year delay trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tardywing.functions.dates import calendar_date, clock_hour, season
from tardywing.functions.delays import CATEGORIES, class_number, late_ratio, total_delay
from tardywing.operators.flights import filter_completed
from tardywing.schemas import DATE_COLUMNS


def summarise_by_season(flights: DataFrame) -> DataFrame:
    """Compute the mean total delay per month, along with the mean for that month's season."""
    monthly_delays = _aggregate_delays(flights, "month").withColumn(
        "season", season(F.col("month"))
    )
    season_mean = F.when(
        F.col("season").isNotNull(), _weighted_mean_over(Window.partitionBy("season"))
    )
    return monthly_delays.select(
        "month",
        "season",
        F.col("flights").alias("n"),
        "avg_delay",
        season_mean.alias("season_avg_delay"),
    )


def summarise_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Summarise departure delays per airport and scheduled hour. Invalid times are grouped under a null hour."""
    return (
        filter_completed(flights)
        .groupBy("origin", clock_hour(F.col("sched_dep_time")).alias("dep_hour"))
        .agg(
            F.count("*").alias("flights"),
            F.avg("dep_delay").alias("avg_dep_delay"),
            late_ratio(F.col("dep_delay")).alias("late_share"),
        )
    )


def summarise_by_day(
    flights: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute the mean total delay per airport and date, with trailing means over ``window_days`` calendar days."""
    daily_delays = _aggregate_delays(flights, "origin", *DATE_COLUMNS).withColumn(
        "flight_date", calendar_date()
    )
    origin_window = Window.partitionBy("origin").orderBy(F.unix_date("flight_date"))
    trailing_means = [
        _weighted_mean_over(origin_window.rangeBetween(1 - days, 0)).alias(
            f"avg_delay_{days}d"
        )
        for days in window_days
    ]
    return daily_delays.dropna(subset="flight_date").select(
        "origin", "flight_date", "flights", "avg_delay", *trailing_means
    )


def compare_year_over_year(flights: DataFrame) -> DataFrame:
    """Compare each carrier's monthly mean total delay with the same month of the immediately preceding year."""
    valid_flights = flights.where(
        F.col("year").isNotNull() & F.col("month").between(1, 12)
    )
    yoy_window = Window.partitionBy("carrier", "month").orderBy("year")
    prior_year_mean = F.when(
        F.lag("year").over(yoy_window) + 1 == F.col("year"),
        F.lag("avg_delay").over(yoy_window),
    )
    return (
        _aggregate_delays(valid_flights, "carrier", "year", "month")
        .drop("minutes")
        .withColumn("previous_avg_delay", prior_year_mean)
        .withColumn("delay_change", F.col("avg_delay") - F.col("previous_avg_delay"))
    )


def compute_category_history(flights: DataFrame) -> DataFrame:
    """Compute the cumulative flight count and mean total delay per category as of each delivery date."""
    class_index = class_number(total_delay())
    category_stats = [
        F.struct(
            F.lit(name).alias("delay_category"),
            F.count_if(class_index == index).alias("new_flights"),
            F.sum(F.when(class_index == index, total_delay())).alias("minutes"),
        )
        for index, name in enumerate(CATEGORIES)
    ]
    cumulative_window = Window.partitionBy("delay_category").orderBy("run_date")
    return (
        filter_completed(flights)
        .groupBy(F.col("received_at").cast("date").alias("run_date"))
        .agg(F.array(*category_stats).alias("categories"))
        .select("run_date", F.inline("categories"))
        .withColumns(
            {
                "count": F.sum("new_flights").over(cumulative_window),
                "minutes": F.sum("minutes").over(cumulative_window),
            }
        )
        .withColumn("avg_delay", F.try_divide("minutes", "count"))
        .drop("minutes")
    )


def _aggregate_delays(flights: DataFrame, *keys: str) -> DataFrame:
    return (
        filter_completed(flights)
        .groupBy(*keys)
        .agg(F.count("*").alias("flights"), F.sum(total_delay()).alias("minutes"))
        .withColumn("avg_delay", F.col("minutes") / F.col("flights"))
    )


def _weighted_mean_over(window: WindowSpec) -> Column:
    """Return the mean delay over a window of aggregated rows, weighted by each row's flight count."""
    return F.sum("minutes").over(window) / F.sum("flights").over(window)
