"""Versioned storage and lookup of linear models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardywing.functions.dates import as_utc, utc_literal, utc_now
from tardywing.models.linear import LinearModel
from tardywing.operators.joins import lookup_join
from tardywing.schemas import MODEL_WEIGHTS_SCHEMA, SAVED_MODELS_SCHEMA
from tardywing.session import create_small_df
from tardywing.sources.files import exists, read_marker, write_marker

_VERSION_ORDER = ("saved_at", "model_id")


def latest_model(
    versions: DataFrame, as_of: datetime | None = None
) -> tuple[int, LinearModel]:
    """Return the id and model of the latest version, saved by ``as_of`` if given. Ties go to the higher id."""
    if as_of is not None:
        versions = versions.where(F.col("saved_at") <= utc_literal(as_of))
    row = versions.orderBy(*[F.desc(name) for name in _VERSION_ORDER]).first()
    if row is None:
        raise LookupError("no model has been saved")
    return row.model_id, LinearModel.from_row(row)


def with_model_as_of(df: DataFrame, versions: DataFrame, time_column: str) -> DataFrame:
    """Add ``model_id`` and ``model`` for the latest version as of each row's time, or null if there is none.

    Each version is exploded to one row per day of its validity interval. The as-of join then becomes
    an equi-join on the day plus a timestamp filter, so ``df`` is never sorted or grouped.
    """
    saved_date = F.col("saved_at").cast("date")
    first_day, last_day = (
        F.lit(day).cast("date")
        for day in versions.agg(F.min(saved_date), F.max(saved_date)).first()
    )

    # There is only one version per training run, so an unpartitioned window is cheap.
    intervals = versions.select(
        "model_id",
        F.struct(*MODEL_WEIGHTS_SCHEMA.names).alias("model"),
        F.col("saved_at").alias("_from"),
        F.lead("saved_at").over(Window.orderBy(*_VERSION_ORDER)).alias("_until"),
    )
    no_model_interval = versions.agg(F.min("saved_at").alias("_until"))
    valid_from = F.col("_from")
    valid_to = F.col("_until")
    event_time = F.col(time_column)
    days = F.sequence(
        F.coalesce(valid_from.cast("date"), first_day),
        F.coalesce(valid_to.cast("date"), last_day),
    )
    versions_by_day = intervals.unionByName(
        no_model_interval, allowMissingColumns=True
    ).withColumn("_day", F.explode_outer(days))

    clamped_day = F.when(
        first_day.isNotNull(),
        F.greatest(first_day, F.least(event_time.cast("date"), last_day)),
    )
    return (
        lookup_join(
            df.withColumn("_day", clamped_day), versions_by_day, ["_day"], "inner"
        )
        .where(
            (valid_from.isNull() | (valid_from <= event_time))
            & (valid_to.isNull() | (event_time < valid_to))
        )
        .drop("_day", "_from", "_until")
    )


class ModelRegistry:
    """An append-only directory of model versions, safe to read while a version is being added."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start_from(self, versions: DataFrame) -> "ModelRegistry":
        """Seed the registry with ``versions``, skipping ids that are already registered."""
        self._append(versions.join(self.versions(), "model_id", "left_anti"))
        return self

    def versions(self) -> DataFrame:
        """Return all saved versions."""
        if not exists(self.spark, self.path):
            return create_small_df(self.spark, [], SAVED_MODELS_SCHEMA)
        return self.spark.read.schema(SAVED_MODELS_SCHEMA).parquet(self.path)

    def add(self, model: LinearModel) -> int:
        """Save ``model`` as the latest version, even under clock skew, and return its id."""
        last_id, last_saved_at = (
            self.versions().agg(F.max("model_id"), F.max("saved_at")).first()
        )
        model_id = (last_id or 0) + 1
        saved_at = max(utc_now(), last_saved_at or datetime.min)
        self._append(
            create_small_df(
                self.spark, [(model_id, saved_at, *model.to_row())], SAVED_MODELS_SCHEMA
            )
        )
        return model_id

    def add_for_run(self, model: LinearModel, run_time: datetime) -> int:
        """Idempotently save ``model`` for the run at ``run_time`` and return the id of that run's version."""
        saved_at = as_utc(run_time)
        # Reserve the id in a marker first. If the version was never written, no row matches and a retry reserves again.
        marker_path = f"{self.path}/_runs/{saved_at:%Y%m%dT%H%M%S%f}.json"
        reserved_id = read_marker(self.spark, marker_path).get("model_id")
        matches_run = (F.col("model_id") == reserved_id) & (
            F.col("saved_at") == utc_literal(saved_at)
        )
        last_id, is_saved = (
            self.versions().agg(F.max("model_id"), F.bool_or(matches_run)).first()
        )
        if is_saved:
            return reserved_id
        model_id = (last_id or 0) + 1
        write_marker(self.spark, marker_path, {"model_id": model_id})
        self._append(
            create_small_df(
                self.spark, [(model_id, saved_at, *model.to_row())], SAVED_MODELS_SCHEMA
            )
        )
        return model_id

    def _append(self, versions: DataFrame) -> None:
        versions.select(*SAVED_MODELS_SCHEMA.names).write.parquet(
            self.path, mode="append"
        )
