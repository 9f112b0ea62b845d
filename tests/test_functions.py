"""Test column expressions on boundary values and edge cases."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from tardywing.functions.dates import calendar_date, clock_hour, to_instant, utc_literal
from tardywing.functions.delays import (
    category,
    class_number,
    delay_band,
    encode_category,
)
from tardywing.functions.keys import row_hash
from tardywing.functions.numbers import parse_decimal, whole
from tardywing.session import create_small_df


def evaluate_column_function(spark, values, data_type, column_fn):
    return [
        row[0]
        for row in create_small_df(spark, zip(values), f"x {data_type}")
        .select(column_fn(F.col("x")))
        .collect()
    ]


def test_on_time_bounds_are_inclusive(spark):
    delays = [-0.01, 0.0, 15.0, 15.01, None]
    assert evaluate_column_function(spark, delays, "double", category) == [
        "early",
        "on_time",
        "on_time",
        "late",
        None,
    ]
    assert evaluate_column_function(spark, delays, "double", class_number) == [
        0,
        1,
        1,
        2,
        None,
    ]
    assert evaluate_column_function(
        spark, delays[:3], "double", lambda delay: category(delay, -5, 5)
    ) == ["on_time", "on_time", "late"]


def test_encode_category_returns_null_for_unknown_labels(spark):
    labels = ["early", "on_time", "late", "Late", None]
    assert evaluate_column_function(spark, labels, "string", encode_category) == [
        0,
        1,
        2,
        None,
        None,
    ]


def test_delay_bands_are_monotonic_and_bounded(spark):
    bands = evaluate_column_function(
        spark, [-1e300, -0.01, 0.0, 0.5, 1e300], "double", delay_band
    )
    assert bands == [-23_040, -1, 0, 8, 23_040]


def test_parse_decimal_returns_null_for_non_decimal_strings(spark):
    texts = ["5", "-.5", "1e2", " 7. ", "12d", "0x1p3", "Infinity", "1,5", "--"]
    assert evaluate_column_function(spark, texts, "string", parse_decimal) == [
        5,
        -0.5,
        100,
        7,
        None,
        None,
        None,
        None,
        None,
    ]


def test_lossy_integer_casts_return_null(spark):
    assert evaluate_column_function(
        spark, [517.0, -1.0, 12.5, 1e12], "double", whole
    ) == [517, -1, None, None]


def test_clock_hour_extracts_hour_from_valid_hhmm_times(spark):
    times = [0, 59, 60, 875, 2359, 2400, 2401, -1, None]
    assert evaluate_column_function(spark, times, "int", clock_hour) == [
        0,
        0,
        None,
        None,
        23,
        0,
        None,
        None,
        None,
    ]


def test_invalid_dates_are_null(spark):
    date_parts = [
        (2024, 2, 29),
        (2023, 2, 29),
        (2023, 13, 1),
        (2023, 1, 0),
        (None, 1, 1),
        (2**31 - 1, 1, 1),
    ]
    dates_df = create_small_df(
        spark, date_parts, "year int, month int, day int"
    ).select(calendar_date())
    assert [row[0] for row in dates_df.collect()] == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
        None,
    ]


def test_utc_timestamps_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    micros = evaluate_column_function(
        spark, timestamps, "timestamp_ntz", lambda ts: F.unix_micros(to_instant(ts))
    )
    assert micros == [1_710_037_800_000_001, -1]
    tz_aware_ts = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(utc_literal(tz_aware_ts)).first()[0] == datetime(
        2024, 1, 1
    )


def test_row_hash_distinguishes_null_positions(spark):
    df = create_small_df(spark, [(None, 5), (5, None)], "a int, b int")
    first, second = df.select(row_hash(["a", "b"], "")).collect()
    assert first != second
