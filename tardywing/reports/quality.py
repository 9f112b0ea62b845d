"""Data quality reports on invalid records, late-arriving data and join fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardywing.functions.dates import calendar_date, is_clock_time
from tardywing.functions.keys import fingerprint
from tardywing.operators.flights import filter_completed, is_completed
from tardywing.operators.percentiles import compute_exact_percentiles
from tardywing.operators.tally import COPIES_COLUMN, count_by_row
from tardywing.schemas import DATE_COLUMNS
from tardywing.sources.csv_files import CsvLoad


def summarise_file_validation(load: CsvLoad) -> DataFrame:
    """Report each flight file's missing columns and its data line counts by validation outcome."""
    files = load.files.groupBy("file_id").agg(
        F.max("missing_columns").alias("missing_columns")
    )
    rejected_counts = load.quarantine.groupBy("file_id").agg(
        F.count("*").alias("rejected_lines")
    )
    accepted_counts = load.rows.groupBy("file_id").agg(
        F.count_if(~is_completed()).alias("missing_delay_lines"),
        F.count_if(is_completed()).alias("usable_lines"),
    )
    count_columns = ["rejected_lines", "missing_delay_lines", "usable_lines"]
    return (
        files.join(rejected_counts, "file_id", "left")
        .join(accepted_counts, "file_id", "left")
        .fillna(0, count_columns)
        .select(
            "file_id",
            "missing_columns",
            sum(F.col(name) for name in count_columns).alias("data_lines"),
            *count_columns,
        )
    )


def count_quality_issues_by_carrier(flights: DataFrame) -> DataFrame:
    """Count each carrier's rows dropped by cleaning, and the invalid dates, invalid times and duplicates that remain.

    A duplicate matches another row on every column except ``received_at``. Rows are compared by fingerprint
    to avoid shuffling their long remarks.
    """
    quality_flags = flights.select(
        "carrier",
        *fingerprint(flights.drop("received_at").columns),
        is_completed().alias("is_kept"),
        calendar_date().isNull().alias("has_bad_date"),
        (~is_clock_time(F.col("dep_time")) | ~is_clock_time(F.col("arr_time"))).alias(
            "has_bad_time"
        ),
    )
    row_count = F.col(COPIES_COLUMN)
    is_kept = F.col("is_kept")
    count_exprs = {
        "total_rows": row_count,
        "dropped_rows": F.when(~is_kept, row_count),
        "bad_dates": F.when(is_kept & F.col("has_bad_date"), row_count),
        "bad_times": F.when(is_kept & F.col("has_bad_time"), row_count),
        "repeats": F.when(is_kept, row_count - 1),
    }
    totals = [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name)
        for name, expr in count_exprs.items()
    ]
    return count_by_row(quality_flags).groupBy("carrier").agg(*totals)


def compute_merge_fanout(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the same-day join's output row count per date, and flag dates with zero or multiple weather rows."""
    dates = (
        filter_completed(flights)
        .select(*DATE_COLUMNS, F.lit(True).alias("is_flight"))
        .union(weather.select(*DATE_COLUMNS, F.lit(False)))
    )
    flight_count = F.col("flights")
    weather_count = F.col("weather_rows")
    weather_state = (
        F.when(weather_count == 0, "absent")
        .when(weather_count == 1, "single")
        .otherwise("repeated")
    )
    return (
        dates.groupBy(*DATE_COLUMNS)
        .agg(
            F.count_if("is_flight").alias("flights"),
            F.count_if(~F.col("is_flight")).alias("weather_rows"),
        )
        .withColumns(
            {
                "merged_rows": flight_count
                * flight_count
                * F.greatest(weather_count, F.lit(1)),
                "weather_state": weather_state,
            }
        )
    )


def compute_delivery_lags(
    flights: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles and the maximum of the lag in days from flight date to ``received_at``, per carrier."""
    lag_days = F.datediff(F.col("received_at").cast("date"), calendar_date())
    percentiles = compute_exact_percentiles(
        flights.where(lag_days.isNotNull()), ["carrier"], lag_days, [*percents, 100]
    )
    renames = {
        "n": "records",
        **{f"p{percent}": f"p{percent}_days" for percent in percents},
        "p100": "max_days",
    }
    return percentiles.withColumnsRenamed(renames)


def compute_reporting_lags(
    feed: DataFrame, threshold_hours: Sequence[int] = (1, 6, 24, 72)
) -> DataFrame:
    """Count the messages of each kind whose lag from event time to send time exceeds each threshold.

    A watermark with that threshold could drop these messages.
    """
    lag_seconds = (
        (F.col("sent_at") - F.col("event_ts")).cast("decimal(18, 6)").cast("double")
    )
    messages = (
        feed.dropna(subset="event_ts")
        .select("message_id", "kind", (lag_seconds / 3600).alias("lag"))
        .distinct()
    )
    lag_hours = F.col("lag")
    late_counts = [
        F.count_if(lag_hours > threshold).alias(f"over_{threshold}h")
        for threshold in threshold_hours
    ]
    return messages.groupBy("kind").agg(
        F.count("*").alias("messages"),
        *late_counts,
        F.max(lag_hours).alias("max_hours"),
    )
