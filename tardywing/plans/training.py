"""Jobs that prepare training data and train, tune and evaluate delay models."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardywing.daily import stages
from tardywing.daily.run import MODEL_VERSIONS
from tardywing.models.evaluation import (
    class_report,
    forecast_metrics,
    feature_importances,
)
from tardywing.models.features import (
    FEATURES,
    FIRST_TEST_YEAR,
    NoTrainingRowsError,
    Scaler,
    distinct_examples,
    count_examples,
    label_flights,
    split_by_year,
    with_target,
)
from tardywing.models.linear import LinearModel, with_prediction
from tardywing.models.logistic import fit_logistic
from tardywing.models.predeparture import (
    SCHEDULE_COLUMNS,
    fit_predeparture,
    with_forecast,
)
from tardywing.models.refit import refit
from tardywing.models.registry import ModelRegistry, latest_model
from tardywing.models.selection import backtest, tune_regularisation
from tardywing.models.trees import fit_boosted, fit_forest, with_tree_prediction
from tardywing.operators.sampling import SEED, TEST_FRACTION, split_tally
from tardywing.operators.tally import expand_row_counts
from tardywing.plans.facts import staged_pairs
from tardywing.sources.datasets import read_input
from tardywing.sources.workspace import Workspace


def open_registry(workspace: Workspace, data_dir: str) -> ModelRegistry:
    """Open the workspace's model registry, seeded with the versions in the ``saved_models`` input table."""
    registry = ModelRegistry(workspace.spark, workspace.path(MODEL_VERSIONS))
    return registry.start_from(read_input(workspace.spark, data_dir, "saved_models"))


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_flights(read_input(spark, data_dir, "flights")).select(
        "year", *FEATURES, "target"
    )


def _save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def split_training_rows(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return labelled rows with a seeded train/test split in ``side``, holding out an exact fraction for testing."""
    return expand_row_counts(
        split_tally(count_examples(_examples(spark, data_dir)), test_fraction, seed)
    )


def scale_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Fit a scaler on the training years only, save it, and use it to standardise the features for all years.

    The scaled columns are null if there are no training rows.
    """
    examples = _examples(spark, data_dir).dropna(subset="year")
    train, _ = split_by_year(examples, first_test_year)
    try:
        scaler = Scaler.fit(distinct_examples(train))
    except NoTrainingRowsError:
        scaled_exprs = [F.lit(None).cast("double")] * len(FEATURES)
    else:
        Workspace(spark, output_dir).write("scaler", scaler.to_frame(spark))
        scaled_exprs = scaler.standardised()
    split_column = (
        F.when(F.col("year") < first_test_year, "train").otherwise("test").alias("side")
    )
    scaled_columns = [
        expr.alias(f"{name}_scaled") for name, expr in zip(FEATURES, scaled_exprs)
    ]
    return examples.select(split_column, "year", *FEATURES, *scaled_columns)


def train_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save the daily run's logistic model on the same-day pairs, and evaluate it on a holdout set.

    Pairs with identical features are aggregated into one weighted example, so individual pairs are never materialised.
    """
    workspace = Workspace(spark, output_dir)
    stages.train(workspace, staged_pairs(spark, data_dir), test_fraction, seed)
    return workspace.read(stages.MODEL_REPORT)


def train_flight_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Fit the logistic model on flights before ``first_test_year``, and score flights from that year onwards.

    The model is saved and reloaded before scoring, so predictions come from the artifact that would be served.
    """
    model_path = Workspace(spark, output_dir).path("flight_model")
    train, test = split_by_year(_examples(spark, data_dir), first_test_year)
    fit_logistic(distinct_examples(train)).save(spark, model_path)
    return with_prediction(
        test, LinearModel.load(spark, model_path).to_column()
    ).select(*test.columns, "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on all flights and return its coefficients on the standardised features.

    A feature's ``importance`` is its mean absolute coefficient over the three classes.
    """
    return feature_importances(
        spark, fit_logistic(distinct_examples(_examples(spark, data_dir)))
    )


def warm_start_retrain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the latest saved model on all flights, and register the result as a new version.

    Warm-starting from its weights takes about ten passes. Returns the new weights with the objective value before
    and after retraining.
    """
    registry = open_registry(Workspace(spark, output_dir), data_dir)
    _, base_model = latest_model(registry.versions())
    initial_state, final_state = refit(
        distinct_examples(_examples(spark, data_dir)), base_model
    )
    registry.add(final_state.model)
    objectives = {
        "start_objective": F.lit(initial_state.objective),
        "end_objective": F.lit(final_state.objective),
    }
    return final_state.model.to_frame(spark).withColumns(objectives)


def backtest_delay_model(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2024
) -> DataFrame:
    """Backtest yearly retraining by measuring each year's accuracy with a model trained on the preceding years."""
    return backtest(_examples(spark, data_dir), range(first_year, last_year + 1))


def tune_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
    lowest_exponent: int = -2,
    highest_exponent: int = 1,
) -> DataFrame:
    """Grid-search the regularisation parameter C over powers of ten and save the model with the lowest holdout log loss."""
    exponents = range(lowest_exponent, highest_exponent + 1)
    best_model, report = tune_regularisation(
        _examples(spark, data_dir), exponents, first_test_year
    )
    best_model.save(spark, Workspace(spark, output_dir).path("tuned_model"))
    return report


def forest_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Fit and save a random forest as an alternative to the logistic model, and score the test years.

    Per-class precision, recall and F1 are written to ``reports/forest_quality``.
    """
    return _fit_and_predict_tree_model(
        Workspace(spark, output_dir), data_dir, "forest", fit_forest, first_test_year
    )


def boosted_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Fit and save boosted trees as an alternative to the logistic model, and score the test years.

    Per-class precision, recall and F1 are written to ``reports/boosted_quality``.
    """
    return _fit_and_predict_tree_model(
        Workspace(spark, output_dir), data_dir, "boosted", fit_boosted, first_test_year
    )


def _fit_and_predict_tree_model(
    workspace: Workspace,
    data_dir: str,
    name: str,
    fit: Callable[[DataFrame], PipelineModel],
    first_test_year: int,
) -> DataFrame:
    train, test = split_by_year(_examples(workspace.spark, data_dir), first_test_year)
    model = _save_and_reload(
        fit(distinct_examples(train)), workspace.path(f"{name}_model")
    )
    predictions = workspace.write(
        f"{name}_predictions", with_tree_prediction(test, model)
    )
    workspace.write(f"reports/{name}_quality", class_report(predictions))
    return predictions


def predeparture_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Fit and save a model on schedule and weather features only, and predict probabilities for the test years.

    Unlike the other models, it has no delay features, so it can be used before departure.
    """
    flights = with_target(read_input(spark, data_dir, "flights")).select(
        *SCHEDULE_COLUMNS, "target"
    )
    weather = read_input(spark, data_dir, "weather")
    train, test = split_by_year(flights, first_test_year)
    model = fit_predeparture(train, weather)
    model.write().overwrite().save(
        Workspace(spark, output_dir).path("predeparture_model")
    )
    return with_forecast(test, weather, model)


def predeparture_model_skill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Evaluate the pre-departure forecast against a constant baseline for each test year."""
    return forecast_metrics(
        predeparture_delay_model(spark, data_dir, output_dir, first_test_year),
        by="year",
    )
