"""SCD Type 2 history of flight delays, with a validity interval for each version."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardywing.functions.dates import utc_literal
from tardywing.incremental.corrections import (
    FLIGHT_KEY,
    MONTH,
    VERSION_ORDER,
    validate_flight_keys,
)
from tardywing.operators.latest import latest_per_key
from tardywing.schemas import DELAY_COLUMNS
from tardywing.session import materialise
from tardywing.sources.patched import MergeOnReadTable

_SCHEMA = """
    year int, month int, day int, carrier string, flight long, origin string, version int, dep_delay double,
    arr_delay double, valid_from timestamp_ntz, valid_to timestamp_ntz
"""


class FlightHistory:
    """History table that adds a version whenever a flight's delays differ from its previous record.

    Loads must be merged in the order they were received; replaying a load is a no-op. A merge
    writes only the versions it inserts or closes, and never deletes any.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeOnReadTable(
            spark, f"{folder}/versions", _SCHEMA, MONTH, [*FLIGHT_KEY, "version"]
        )
        self._quarantine = f"{folder}/quarantine"

    def merge(self, records_df: DataFrame, load_no: int) -> None:
        """Merge incoming records into the history, quarantining those with a null key column."""
        updates_df = validate_flight_keys(records_df, self._quarantine, load_no)
        if not self._table.is_loaded():
            self._table.load(build_versions(updates_df), sized_like=updates_df)
            return
        updates_df = materialise(updates_df.distinct())
        keys_df = updates_df.select(*FLIGHT_KEY).distinct()
        existing_df = materialise(
            self._table.read_around(updates_df).join(
                keys_df, list(FLIGHT_KEY), "left_semi"
            )
        )
        prior_records_df = existing_df.withColumnRenamed(
            "valid_from", "received_at"
        ).select(*updates_df.columns)
        self._table.patch(
            build_versions(prior_records_df.union(updates_df)).exceptAll(existing_df)
        )

    def read(self) -> DataFrame:
        """Return one row per version. ``valid_to`` is exclusive, and null for a flight's current version."""
        return self._table.read()

    def known_at(self, as_of: datetime) -> DataFrame:
        """Return the version valid at ``as_of`` for each flight received by that time."""
        as_of_utc = utc_literal(as_of)
        valid_to = F.col("valid_to")
        return self.read().where(
            (F.col("valid_from") <= as_of_utc)
            & (valid_to.isNull() | (as_of_utc < valid_to))
        )


def build_versions(records_df: DataFrame) -> DataFrame:
    """Build numbered versions from records with valid keys, breaking ``received_at`` ties by largest delays.

    Records are sorted within each received date and only daily summaries are sorted across dates, so even a
    flight with constant updates is spread over many tasks, which limits skew.
    """
    daily_key = [*FLIGHT_KEY, "received_on"]
    delays = F.col("delays")
    received_at = F.col("received_at")
    deduplicated_df = latest_per_key(
        records_df, [*FLIGHT_KEY, "received_at"], VERSION_ORDER[1:]
    )
    day_window = Window.partitionBy(*daily_key).orderBy(received_at)
    changes_df = (
        deduplicated_df.withColumns(
            {
                "received_on": received_at.cast("date"),
                "delays": F.struct(*DELAY_COLUMNS),
            }
        )
        .withColumn("is_resent", F.lag(delays).over(day_window).eqNullSafe(delays))
        .where(~F.col("is_resent"))
        .withColumns(
            {
                "place": F.row_number().over(day_window),
                "next_that_day": F.lead(received_at).over(day_window),
            }
        )
    )
    daily_df = changes_df.groupBy(*daily_key).agg(
        F.count("*").alias("changes"),
        F.min_by(delays, received_at).alias("opening"),
        F.max_by(delays, received_at).alias("closing"),
        F.min(received_at).alias("first_at"),
        F.min("next_that_day").alias("second_at"),
    )

    # A day's first record does not start a version if the previous received date ended with the same delays.
    flight_window = Window.partitionBy(*FLIGHT_KEY)
    is_continuation = F.col("continues")
    cross_day_window = flight_window.orderBy("received_on")
    later_days_window = flight_window.orderBy(F.desc("received_on")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    day_offsets_df = daily_df.withColumn(
        "continues",
        F.lag("closing").over(cross_day_window).eqNullSafe(F.col("opening")),
    ).select(
        *daily_key,
        is_continuation,
        (
            F.sum(F.col("changes") - is_continuation.cast("int")).over(cross_day_window)
            - F.col("changes")
        ).alias("versions_before"),
        F.min(F.when(is_continuation, F.col("second_at")).otherwise(F.col("first_at")))
        .over(later_days_window)
        .alias("next_later"),
    )
    return (
        changes_df.join(day_offsets_df, daily_key)
        .where(~is_continuation | (F.col("place") > 1))
        .select(
            *FLIGHT_KEY,
            (F.col("versions_before") + F.col("place")).cast("int").alias("version"),
            *DELAY_COLUMNS,
            received_at.alias("valid_from"),
            F.coalesce("next_that_day", "next_later").alias("valid_to"),
        )
    )
