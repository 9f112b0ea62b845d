"""Cleaning and labelling flight records, one output row per flight."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardywing.functions.dates import utc_literal
from tardywing.functions.delays import category, total_delay
from tardywing.functions.keys import all_of
from tardywing.functions.numbers import has_value
from tardywing.schemas import DATE_COLUMNS, DELAY_COLUMNS, WORKING_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing all missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"required columns are missing: {', '.join(missing)}")
    return df


def is_completed() -> Column:
    """Check whether a flight has both delays; cancelled and diverted flights are missing at least one."""
    return all_of([has_value(F.col(name)) for name in DELAY_COLUMNS])


def filter_completed(flights: DataFrame) -> DataFrame:
    """Keep flights that have both a departure and an arrival delay."""
    return require_columns(flights, DELAY_COLUMNS).where(is_completed())


def clean_flights(flights: DataFrame) -> DataFrame:
    """Select the ten working columns of completed flights, leaving source values unchanged."""
    return filter_completed(
        require_columns(flights, WORKING_COLUMNS).select(*WORKING_COLUMNS)
    )


def filter_received_between(
    flights: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep rows with ``start <= received_at < end``; ``None`` leaves that side unbounded."""
    if start is not None:
        flights = flights.where(F.col("received_at") >= utc_literal(start))
    if end is not None:
        flights = flights.where(F.col("received_at") < utc_literal(end))
    return flights


def with_statuses(flights: DataFrame) -> DataFrame:
    """Add ``dep_status`` and ``arr_status``, the categories of the two delays."""
    return flights.withColumns(
        {
            "dep_status": category(F.col("dep_delay")),
            "arr_status": category(F.col("arr_delay")),
        }
    )


def with_totals(df: DataFrame) -> DataFrame:
    """Add ``total_delay`` and its ``delay_category``. Two on-time delays (e.g. 10 + 10) can sum to a late total."""
    return df.withColumns(
        {"total_delay": total_delay(), "delay_category": category(total_delay())}
    )


def select_departures(flights: DataFrame) -> DataFrame:
    """Select the date, delay and status of each departure."""
    return flights.select(
        *DATE_COLUMNS, "dep_delay", category(F.col("dep_delay")).alias("dep_status")
    )


def select_arrivals(flights: DataFrame) -> DataFrame:
    """Select the date, delay and status of each arrival. Arrivals after midnight keep the flight's date."""
    return flights.select(
        *DATE_COLUMNS, "arr_delay", category(F.col("arr_delay")).alias("arr_status")
    )
