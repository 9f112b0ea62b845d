"""Helpers for dates, HHMM times and UTC timestamps. Invalid values return null instead of raising."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons of the northern hemisphere.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}

_EPOCH = datetime(1970, 1, 1)


def calendar_date() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns, or return null if it is invalid."""
    year = F.col("year")
    month = F.col("month")
    day = F.col("day")
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        year.between(1, 9999) & month.between(1, 12),
        F.when(day.between(1, days_in_month), F.make_date(year, month, day)),
    )


def season(month: Column) -> Column:
    """Map a month number to its season name."""
    return F.coalesce(
        *[F.when(month.isin(*months), name) for name, months in SEASONS.items()]
    )


def is_clock_time(hhmm: Column) -> Column:
    """Check whether a value is a valid HHMM time. Midnight may be 0 or 2400; null is invalid."""
    return hhmm.isNotNull() & hhmm.between(0, 2400) & (hhmm % 100 < 60)


def clock_hour(hhmm: Column) -> Column:
    """Extract the hour (0 to 23) from an HHMM time."""
    return F.when(is_clock_time(hhmm), (hhmm / 100).cast("int") % 24)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(timezone.utc))


def utc_literal(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type watermarks require, in any session time zone."""
    return F.timestamp_seconds((utc_time - utc_literal(_EPOCH)).cast("decimal(18, 6)"))
