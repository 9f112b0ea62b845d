"""Jobs that apply and evaluate saved versions of the delay model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.daily import stages
from tardywing.functions.dates import utc_now
from tardywing.models import evaluation
from tardywing.models.features import label_flights
from tardywing.models.linear import (
    PROBABILITIES,
    LinearModel,
    with_prediction,
    with_probabilities,
)
from tardywing.models.registry import ModelRegistry, latest_model
from tardywing.models.selection import compare_versions
from tardywing.plans.facts import staged_pairs
from tardywing.plans.training import open_registry
from tardywing.schemas import CODE_COLUMNS, DATE_COLUMNS, DELAY_COLUMNS
from tardywing.sources.datasets import read_input
from tardywing.sources.workspace import Workspace

NEGLIGIBLE_PROBABILITY = 1e-12


def _score_flights(flights: DataFrame, model_id: int, model: LinearModel) -> DataFrame:
    return with_prediction(
        label_flights(flights).withColumn("model_id", F.lit(model_id).cast("long")),
        model.to_column(),
    )


def _score_with_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_flights(
        read_input(spark, data_dir, "flights"),
        *latest_model(read_input(spark, data_dir, "saved_models"))
    )


def _store_scores(workspace: Workspace, scored: DataFrame) -> DataFrame:
    probabilities = [
        F.when(F.col(name) < NEGLIGIBLE_PROBABILITY, 0.0)
        .otherwise(F.col(name))
        .alias(name)
        for name in PROBABILITIES
    ]
    predictions = with_probabilities(scored).select(
        *DATE_COLUMNS,
        *CODE_COLUMNS,
        *DELAY_COLUMNS,
        "model_id",
        "prediction",
        *probabilities
    )
    return workspace.write("scored_flights", predictions)


def score_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score each flight with the latest saved model and write the predicted class index and three probabilities.

    Model versions are read from ``registry_dir`` if set (e.g. the daily run's ``model_versions``), otherwise
    from the ``saved_models`` table. Probabilities below ``NEGLIGIBLE_PROBABILITY`` are stored as 0.
    """
    if registry_dir is None:
        return _store_scores(
            Workspace(spark, output_dir), _score_with_latest_model(spark, data_dir)
        )
    latest_version = latest_model(ModelRegistry(spark, registry_dir).versions())
    return _store_scores(
        Workspace(spark, output_dir),
        _score_flights(read_input(spark, data_dir, "flights"), *latest_version),
    )


def serve_daily_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Train the daily model, register it with timestamp ``now``, and score all flights.

    Scoring uses the latest registered version as of ``now``. Rerunning with the same ``now`` adds no new version.
    """
    workspace = Workspace(spark, output_dir)
    now = now or utc_now()
    registry = open_registry(workspace, data_dir)
    stages.train(workspace, staged_pairs(spark, data_dir), registry=registry, now=now)
    latest_version = latest_model(registry.versions(), as_of=now)
    return _store_scores(
        workspace,
        _score_flights(read_input(spark, data_dir, "flights"), *latest_version),
    )


def model_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1, their averages, and accuracy for the latest saved model."""
    return evaluation.class_report(_score_with_latest_model(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest saved model's confusion matrix as flight counts by ``target`` and ``prediction``."""
    return evaluation.confusion_counts(_score_with_latest_model(spark, data_dir))


def probability_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Bin the latest saved model's predicted probabilities to assess calibration.

    For each class and bin, ``n`` is the flight count and ``hits`` is the number that belong to the class. For a
    calibrated model, ``hits / n`` falls within the bin.
    """
    return evaluation.calibration(
        with_probabilities(_score_with_latest_model(spark, data_dir)), bins
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved model versions by accuracy on the same flights. Rank 1 is the version to serve."""
    flights = label_flights(read_input(spark, data_dir, "flights"))
    return compare_versions(flights, read_input(spark, data_dir, "saved_models"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the delay features, standardised with the latest saved model's scaler.

    When the data matches the training distribution, ``mean_shift`` is near 0 and ``spread_ratio`` is near 1.
    """
    _, model = latest_model(read_input(spark, data_dir, "saved_models"))
    return evaluation.drift(read_input(spark, data_dir, "flights"), model.scaler)
