"""Reports on the relationship between flight delays and weather.

All flights on a date share the same weather, so flights are pre-aggregated by date before the
join. When a date has multiple weather rows, the maximum reading of each measure is used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardywing.functions.delays import is_late, total_delay
from tardywing.operators.flights import filter_completed
from tardywing.operators.joins import join_null_safe
from tardywing.operators.weather import compute_daily_max_weather
from tardywing.schemas import DATE_COLUMNS, MEASURE_COLUMNS
from tardywing.session import create_small_df

BAND_WIDTHS = {
    "temp_c": 5,
    "wind_kph": 10,
    "humidity": 10,
    "precip_mm": 5,
    "visibility_km": 2,
}


def summarise_delay_by_band(
    flights: DataFrame, weather: DataFrame, band_widths: Mapping[str, int] = BAND_WIDTHS
) -> DataFrame:
    """Return flight count, mean total delay and late ratio per measure and band; missing readings get a null band."""
    daily_stats = (
        filter_completed(flights)
        .groupBy(*DATE_COLUMNS)
        .agg(
            F.count("*").alias("flights"),
            F.sum(total_delay()).alias("minutes"),
            F.count_if(is_late(total_delay())).alias("late"),
        )
    )
    band_width = F.map_from_arrays(
        F.lit(list(band_widths)), F.lit(list(band_widths.values()))
    )[F.col("measure")]
    band_start = F.try_multiply(
        F.floor(F.col("reading") / band_width), band_width
    ).try_cast("int")
    return (
        _with_readings(daily_stats, weather)
        .groupBy("measure", band_start.alias("band_start"))
        .agg(
            F.sum("flights").alias("flights"),
            (F.sum("minutes") / F.sum("flights")).alias("avg_delay"),
            (F.sum("late") / F.sum("flights")).alias("late_share"),
        )
    )


def compute_delay_correlations(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the flight-level Pearson correlation of each measure with departure, arrival and total delay."""
    delays = {
        "dep": F.col("dep_delay"),
        "arr": F.col("arr_delay"),
        "total": total_delay(),
    }
    agg_funcs = {"mean": F.avg, "variance": F.var_pop, "min": F.min, "max": F.max}
    daily_aggs = [
        func(delay).alias(f"{name}_{stat}")
        for name, delay in delays.items()
        for stat, func in agg_funcs.items()
    ]
    daily_stats = (
        filter_completed(flights)
        .groupBy(*DATE_COLUMNS)
        .agg(F.count("*").alias("flights"), *daily_aggs)
    )

    deviations = {
        f"{name}_offset": _deviation_from_overall_mean(f"{name}_mean")
        for name in delays
    }
    correlations = (
        _with_readings(daily_stats, weather)
        .dropna(subset="reading")
        .withColumns(
            {"reading_offset": _deviation_from_overall_mean("reading"), **deviations}
        )
        .groupBy("measure")
        .agg(
            F.sum("flights").alias("flights"),
            *[_pooled_correlation(name).alias(f"{name}_corr") for name in delays],
        )
    )
    measures = create_small_df(
        flights.sparkSession, [(name,) for name in MEASURE_COLUMNS], "measure string"
    )
    return measures.join(correlations, "measure", "left").fillna({"flights": 0})


def _with_readings(daily_stats: DataFrame, weather: DataFrame) -> DataFrame:
    """Join the daily weather and unpivot to one row per date and ``measure``, with its value in ``reading``."""
    joined = join_null_safe(
        daily_stats, compute_daily_max_weather(weather), DATE_COLUMNS, "left"
    )
    return joined.unpivot(
        daily_stats.columns, list(MEASURE_COLUMNS), "measure", "reading"
    )


def _deviation_from_overall_mean(column: str) -> Column:
    window = Window.partitionBy("measure")
    return F.col(column) - F.sum(F.col("flights") * F.col(column)).over(window) / F.sum(
        "flights"
    ).over(window)


def _pooled_correlation(delay_prefix: str) -> Column:
    """Aggregate daily statistics into a correlation. Delay variance is within-day plus between-day variance."""
    flight_count = F.col("flights")
    reading_dev = F.col("reading_offset")
    delay_dev = F.col(f"{delay_prefix}_offset")
    reading_sum_sq = F.sum(flight_count * reading_dev * reading_dev)
    delay_sum_sq = F.sum(
        flight_count * (F.col(f"{delay_prefix}_variance") + delay_dev * delay_dev)
    )
    both_vary = (F.min("reading") < F.max("reading")) & (
        F.min(f"{delay_prefix}_min") < F.max(f"{delay_prefix}_max")
    )
    return F.when(
        both_vary,
        F.try_divide(
            F.sum(flight_count * reading_dev * delay_dev),
            F.sqrt(reading_sum_sq * delay_sum_sq),
        ),
    )
