"""Fact table that applies weather revisions without reprocessing the source flight records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardywing.functions.delays import total_delay
from tardywing.operators.flights import filter_completed
from tardywing.operators.joins import lookup_join
from tardywing.operators.latest import latest_per_key
from tardywing.operators.weather import clean_weather, with_weather
from tardywing.schemas import DATE_COLUMNS, MEASURE_COLUMNS, WEATHER_REVISIONS_SCHEMA
from tardywing.session import checkpoint
from tardywing.sources.patched import MergeOnReadTable
from tardywing.sources.tables import SnapshotTable

_FACT_SCHEMA = """
    year int, month int, day int, carrier string, origin string, dest string, total_delay double, temp_c double,
    wind_kph double, humidity double, precip_mm double, visibility_km double, revision_id long, is_extra boolean
"""


class RevisableFacts:
    """Fact table of flights joined with weather, stored alongside a snapshot of the weather table.

    The join fans out on dates with multiple weather rows, and a revision collapses it to one row per flight.
    Flights have no unique key, so all but one row per flight are flagged ``is_extra`` at load time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._facts = MergeOnReadTable(
            spark,
            f"{folder}/facts",
            _FACT_SCHEMA,
            ["year", "month"],
            DATE_COLUMNS,
            lookup_join,
        )
        self._weather = SnapshotTable(
            spark, f"{folder}/weather", WEATHER_REVISIONS_SCHEMA
        )

    def load(self, flights_df: DataFrame, weather_df: DataFrame) -> None:
        """Overwrite both tables using the completed flights and the unrevised weather."""
        self._weather.replace(clean_weather(weather_df).to(WEATHER_REVISIONS_SCHEMA))
        row_number = F.row_number().over(
            Window.partitionBy(*DATE_COLUMNS).orderBy(*MEASURE_COLUMNS)
        )
        facts_df = with_weather(
            filter_completed(flights_df),
            self.weather().withColumn("is_extra", row_number > 1),
        )
        self._facts.load(
            facts_df.withColumn("total_delay", total_delay()), sized_like=flights_df
        )

    def revise(self, revisions_df: DataFrame) -> None:
        """Apply each date's latest revision, writing only affected rows. Skip stale or already applied revisions."""
        weather_df = self.weather()
        candidates_df = weather_df.unionByName(clean_weather(revisions_df)).dropna(
            subset="revision_id"
        )
        latest_df = latest_per_key(
            candidates_df, DATE_COLUMNS, ["revised_at", "revision_id"]
        )
        updates_df = checkpoint(latest_df.join(weather_df, "revision_id", "left_anti"))
        if updates_df.isEmpty():
            return
        # Write the weather table last, so a restart after a partial failure reapplies these revisions.
        self._facts.patch(
            _apply_revisions(self._facts.read_around(updates_df), updates_df)
        )
        self._weather.replace(
            lookup_join(
                weather_df, updates_df.select(*DATE_COLUMNS), DATE_COLUMNS, "left_anti"
            ).unionByName(updates_df)
        )

    def read(self) -> DataFrame:
        """Return the fact rows, with ``revision_id`` set where the weather was revised."""
        return self._facts.read().drop("is_extra")

    def weather(self) -> DataFrame:
        """Return the current weather snapshot, including applied revisions."""
        return self._weather.read()


def _apply_revisions(facts_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Return one fact row per flight on the revised dates, with updated weather columns."""
    revised_columns = (*MEASURE_COLUMNS, "revision_id")
    flights_df = facts_df.where(~F.col("is_extra").eqNullSafe(True)).drop(
        *revised_columns
    )
    return lookup_join(
        flights_df,
        revisions_df.select(*DATE_COLUMNS, *revised_columns),
        DATE_COLUMNS,
        "inner",
    )
