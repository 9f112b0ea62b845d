"""Current-state flight table, maintained by upserting resent and corrected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.functions.keys import all_of
from tardywing.functions.numbers import nan_to_null
from tardywing.operators.flights import with_totals
from tardywing.operators.latest import latest_per_key
from tardywing.schemas import DATE_COLUMNS, DELAY_COLUMNS
from tardywing.session import materialise
from tardywing.sources.datasets import overwrite_parquet
from tardywing.sources.patched import MergeOnReadTable

FLIGHT_KEY = (*DATE_COLUMNS, "carrier", "flight", "origin")
VERSION_ORDER = ("received_at", "arr_delay", "dep_delay")
MONTH = ("year", "month")

_SCHEMA = """
    year int, month int, day int, carrier string, flight long, origin string, dep_delay double, arr_delay double,
    total_delay double, delay_category string, received_at timestamp_ntz
"""


def validate_flight_keys(
    records_df: DataFrame, quarantine_path: str, load_no: int
) -> DataFrame:
    """Quarantine records with a null key column; return the key, ``received_at`` and delays (NaN as null) of the rest."""
    has_key = all_of([F.col(name).isNotNull() for name in FLIGHT_KEY])
    overwrite_parquet(
        records_df.where(~has_key), f"{quarantine_path}/load_no={load_no}"
    )
    cleaned_delays = {name: nan_to_null(F.col(name)) for name in DELAY_COLUMNS}
    return (
        records_df.where(has_key)
        .withColumns(cleaned_delays)
        .select(*FLIGHT_KEY, *VERSION_ORDER)
    )


class CurrentFlights:
    """Latest record per flight by ``received_at``, even if its delays are null, so load order does not matter."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._table = MergeOnReadTable(
            spark, f"{folder}/flights", _SCHEMA, MONTH, FLIGHT_KEY
        )
        self._quarantine = f"{folder}/quarantine"

    def merge(self, records_df: DataFrame, load_no: int) -> None:
        """Upsert flight records, writing only new or changed flights."""
        updates_df = latest_per_key(
            validate_flight_keys(records_df, self._quarantine, load_no),
            FLIGHT_KEY,
            VERSION_ORDER,
        )
        if not self._table.is_loaded():
            self._table.load(with_totals(updates_df), sized_like=records_df)
            return
        updates_df = materialise(updates_df)
        existing_df = self._table.read_around(updates_df).select(
            *FLIGHT_KEY, F.struct(*VERSION_ORDER).alias("stored")
        )
        should_upsert = F.col("stored").isNull() | (
            F.struct(*VERSION_ORDER) > F.col("stored")
        )
        self._table.patch(
            with_totals(
                updates_df.join(existing_df, list(FLIGHT_KEY), "left").where(
                    should_upsert
                )
            )
        )

    def read(self) -> DataFrame:
        """Return the current record for each flight."""
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the records quarantined for a null key column, with their ``load_no``."""
        return self.spark.read.parquet(self._quarantine)
