"""Join flights to daily weather, which is shared by all airports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardywing.functions.dates import calendar_date
from tardywing.functions.numbers import nan_to_null
from tardywing.operators.flights import filter_completed, with_statuses, with_totals
from tardywing.operators.joins import lookup_join
from tardywing.operators.latest import latest_per_key
from tardywing.schemas import DATE_COLUMNS, MEASURE_COLUMNS


def clean_weather(weather: DataFrame) -> DataFrame:
    """Replace NaN with null in the weather measure columns."""
    return weather.withColumns(
        {name: nan_to_null(F.col(name)) for name in MEASURE_COLUMNS}
    )


def compute_daily_max_weather(weather: DataFrame) -> DataFrame:
    """Aggregate to one row per date with the maximum of each measure, to avoid join fan-out."""
    return (
        clean_weather(weather)
        .groupBy(*DATE_COLUMNS)
        .agg(*[F.max(name).alias(name) for name in MEASURE_COLUMNS])
    )


def with_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join weather on date, producing one row per match or a single row with null measures if unmatched."""
    return lookup_join(df, clean_weather(weather), DATE_COLUMNS)


def build_flight_facts(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Enrich completed flights with per-flight statuses, total delay and daily weather. Supports streaming."""
    return with_weather(with_totals(with_statuses(filter_completed(flights))), weather)


def with_latest_weather(
    flights: DataFrame, weather: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Add ``flight_date`` and the latest weather as of that date, looking back at most ``max_age_days``.

    Flights with an invalid date are dropped. The as-of match is resolved on the weather side,
    once per calendar day, so the flights need only an equi-join and are never sorted.
    """
    daily_weather = (
        compute_daily_max_weather(weather)
        .select(calendar_date().alias("weather_date"), *MEASURE_COLUMNS)
        .where(F.col("weather_date").isNotNull())
    )
    covered_days = F.sequence("weather_date", F.date_add("weather_date", max_age_days))
    latest_weather = latest_per_key(
        daily_weather.withColumn("flight_date", F.explode(covered_days)),
        ["flight_date"],
        ["weather_date"],
    )
    valid_flights = flights.withColumn("flight_date", calendar_date()).where(
        F.col("flight_date").isNotNull()
    )
    return lookup_join(valid_flights, latest_weather, ["flight_date"])
