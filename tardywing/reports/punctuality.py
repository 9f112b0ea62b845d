"""Punctuality reports by carrier, route and airport. Code comparisons are case- and whitespace-sensitive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardywing.functions.delays import (
    CATEGORIES,
    counts_by_category,
    is_late,
    total_delay,
)
from tardywing.operators.flights import filter_completed, with_statuses
from tardywing.operators.percentiles import compute_exact_percentiles

AIRPORT_FIELDS = ("departures", "late_departures", "arrivals", "late_arrivals")
DASHBOARD_FILTERS = {
    "year": "all_years",
    "carrier": "all_carriers",
    "origin": "all_origins",
}
PERCENTILES = (50, 90, 99)


def compute_status_transitions(flights: DataFrame) -> DataFrame:
    """Compute each carrier's departure-to-arrival status transition rates and mean minutes recovered."""
    dep_status_window = Window.partitionBy("carrier", "dep_status")
    return (
        with_statuses(filter_completed(flights))
        .groupBy("carrier", "dep_status", "arr_status")
        .agg(
            F.count("*").alias("flights"),
            F.avg(F.col("dep_delay") - F.col("arr_delay")).alias("avg_gain"),
        )
        .withColumn(
            "share", F.col("flights") / F.sum("flights").over(dep_status_window)
        )
        .select("carrier", "dep_status", "arr_status", "flights", "share", "avg_gain")
    )


def rank_carriers(flights: DataFrame) -> DataFrame:
    """Rank carriers within each year by late ratio, lowest first. Ties share a rank."""
    return (
        filter_completed(flights)
        .dropna(subset=["year", "carrier"])
        .groupBy("year", "carrier")
        .agg(
            F.count("*").alias("flights"),
            *counts_by_category(total_delay()),
            F.avg(total_delay()).alias("avg_delay"),
        )
        .withColumn("late_share", F.col("late") / F.col("flights"))
        .withColumn(
            "year_rank", F.rank().over(Window.partitionBy("year").orderBy("late_share"))
        )
        .select(
            "year",
            "carrier",
            "flights",
            *CATEGORIES,
            "late_share",
            "avg_delay",
            "year_rank",
        )
    )


def find_costliest_routes(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's ``top_n`` routes by total delay minutes from late flights."""
    late_delay = F.when(is_late(total_delay()), total_delay())
    rank_window = Window.partitionBy("year").orderBy(
        F.desc("late_minutes"), "origin", "dest"
    )
    return (
        filter_completed(flights)
        .dropna(subset=["year", "origin", "dest"])
        .groupBy("year", "origin", "dest")
        .agg(
            F.count("*").alias("flights"),
            F.count(late_delay).alias("late_flights"),
            F.sum(late_delay).alias("late_minutes"),
        )
        .where(F.col("late_flights") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "year", "place", "origin", "dest", "flights", "late_flights", "late_minutes"
        )
    )


def build_dashboard_cube(flights: DataFrame) -> DataFrame:
    """Compute delay metrics for every combination of dashboard filters.

    Grouping flags such as ``all_years`` distinguish an unset filter from a null in the data. Flights are
    pre-aggregated at the finest grain, so the cube's eightfold row expansion applies only to the aggregates.
    """
    base_totals = (
        filter_completed(flights)
        .groupBy(*DASHBOARD_FILTERS)
        .agg(
            F.count("*").alias("flights"),
            *counts_by_category(total_delay()),
            F.sum(total_delay()).alias("minutes"),
        )
    )
    count_columns = ("flights", *CATEGORIES)
    return (
        base_totals.cube(*DASHBOARD_FILTERS)
        .agg(
            *[
                (F.grouping(name) == 1).alias(flag)
                for name, flag in DASHBOARD_FILTERS.items()
            ],
            *[F.sum(name).alias(name) for name in count_columns],
            (F.sum("minutes") / F.sum("flights")).alias("avg_delay"),
        )
        .select(
            *DASHBOARD_FILTERS.values(), *DASHBOARD_FILTERS, *count_columns, "avg_delay"
        )
    )


def count_airport_movements(flights: DataFrame) -> DataFrame:
    """Count total and late departures and arrivals per ``airport``."""
    route_counts = (
        filter_completed(flights)
        .groupBy("origin", "dest")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_late(F.col("dep_delay"))).alias("left_late"),
            F.count_if(is_late(F.col("arr_delay"))).alias("landed_late"),
        )
    )
    zero = F.lit(0).cast("long")
    departure_columns = ("origin", "flights", "left_late", zero, zero)
    arrival_columns = ("dest", zero, zero, "flights", "landed_late")
    return (
        route_counts.select(
            F.stack(F.lit(2), *departure_columns, *arrival_columns).alias(
                "airport", *AIRPORT_FIELDS
            )
        )
        .dropna(subset="airport")
        .groupBy("airport")
        .agg(*[F.sum(name).alias(name) for name in AIRPORT_FIELDS])
    )


def compute_airport_percentiles(
    flights: DataFrame, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles and the maximum of total delay per origin, without interpolation."""
    percentiles = compute_exact_percentiles(
        filter_completed(flights), ["origin"], total_delay(), [*percents, 100]
    )
    return percentiles.withColumnsRenamed({"n": "flights", "p100": "max_delay"})


def estimate_route_percentiles(
    flights: DataFrame, percents: Sequence[int] = PERCENTILES, accuracy: int = 2_000
) -> DataFrame:
    """Compute approximate percentiles of total delay per route and carrier, with a rank error of 1 / ``accuracy``."""
    approx_percentiles = F.percentile_approx(
        total_delay(), [percent / 100 for percent in percents], accuracy
    )
    return (
        filter_completed(flights)
        .groupBy("origin", "dest", "carrier")
        .agg(F.count("*").alias("flights"), approx_percentiles.alias("found"))
        .withColumns(
            {
                f"p{percent}": F.col("found")[index]
                for index, percent in enumerate(percents)
            }
        )
        .drop("found")
    )


def estimate_late_distinct_counts(
    flights: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct route and aircraft counts for late flights, per month and per year (null ``month``).

    Yearly counts merge the monthly HyperLogLog sketches, so the flights are scanned only once. The
    default precision has a standard error of 0.8%.
    """
    late_flights = filter_completed(flights).where(
        is_late(total_delay())
        & F.col("year").isNotNull()
        & F.col("month").between(1, 12)
    )
    # Hash the keys because HLL sketches ignore empty strings, which are valid codes here.
    hashed_keys = {
        "routes": F.when(
            F.col("origin").isNotNull() & F.col("dest").isNotNull(),
            F.xxhash64("origin", "dest"),
        ),
        "aircraft": F.when(F.col("tailnum").isNotNull(), F.xxhash64("tailnum")),
    }
    monthly_sketches = late_flights.groupBy("year", "month").agg(
        F.count("*").alias("late_flights"),
        *[
            F.hll_sketch_agg(hashed_key, precision_bits).alias(name)
            for name, hashed_key in hashed_keys.items()
        ],
    )
    return (
        monthly_sketches.withColumn("month", F.explode(F.array("month", F.lit(None))))
        .groupBy("year", "month")
        .agg(
            F.sum("late_flights").alias("late_flights"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ],
        )
    )
