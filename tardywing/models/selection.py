"""Model selection: version comparison, regularisation tuning and backtesting by year.

Each function scans the flights once, aggregating them into weighted distinct examples shared by all candidates.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tardywing.models.evaluation import accuracy
from tardywing.models.features import FIRST_TEST_YEAR, Scaler, distinct_examples
from tardywing.models.linear import LinearModel, cross_entropy, with_prediction
from tardywing.models.logistic import fit_logistic
from tardywing.operators.tally import COPIES_COLUMN, count_total_copies, weighted_mean
from tardywing.session import run_concurrently, create_small_df

_MIN_PROBABILITY = 1e-15
_VERSIONS_PER_PASS = 64


def compare_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each saved version's accuracy, log loss and rank on labelled rows. Ties go to the higher id."""
    examples = distinct_examples(df)
    metric_dfs = [
        create_small_df(
            df.sparkSession,
            [],
            "model_id long, flights long, accuracy double, log_loss double",
        )
    ]
    version_iter = versions.toLocalIterator()
    while batch := list(islice(version_iter, _VERSIONS_PER_PASS)):
        metric_dfs.append(_score_versions(examples, batch))
    return (
        versions.select("model_id")
        .join(reduce(DataFrame.unionByName, metric_dfs), "model_id", "left")
        .fillna({"flights": 0})
        .withColumn(
            "model_rank",
            F.row_number().over(Window.orderBy(F.desc("accuracy"), F.desc("model_id"))),
        )
    )


def _score_versions(examples: DataFrame, versions: Sequence[Row]) -> DataFrame:
    candidates = [
        F.struct(
            F.lit(row.model_id).cast("long"), LinearModel.from_row(row).to_column()
        )
        for row in versions
    ]
    exploded = examples.select(
        "*", F.inline(F.array(*candidates)).alias("model_id", "model")
    )
    scored = with_prediction(exploded, F.col("model"))
    loss = F.least(cross_entropy(), -F.log(F.lit(_MIN_PROBABILITY)))
    return scored.groupBy("model_id").agg(
        F.sum(COPIES_COLUMN).alias("flights"),
        accuracy(scored),
        weighted_mean(scored, loss).alias("log_loss"),
    )


def backtest(df: DataFrame, test_years: Iterable[int]) -> DataFrame:
    """Report each test year's accuracy when training on earlier years. Skips years with no train or test rows."""
    spark = df.sparkSession
    examples = distinct_examples(df.dropna(subset="year"), "year")

    def evaluate_year(year: int) -> tuple | None:
        train = distinct_examples(examples.where(F.col("year") < year))
        test = examples.where(F.col("year") == year)
        train_count = count_total_copies(train)
        test_count = count_total_copies(test)
        if not (train_count and test_count):
            return None
        scored = with_prediction(test, fit_logistic(train).to_column())
        return year, train_count, test_count, scored.agg(accuracy(scored)).first()[0]

    results = filter(None, run_concurrently(spark, evaluate_year, test_years))
    return create_small_df(
        spark,
        results,
        "test_year int, train_rows long, test_rows long, accuracy double",
    )


def tune_regularisation(
    df: DataFrame, exponents: Sequence[int], first_test_year: int = FIRST_TEST_YEAR
) -> tuple[LinearModel, DataFrame]:
    """Grid-search C = 10 ** exponent, scoring by log loss on the years from ``first_test_year`` onwards.

    Returns the best model and a report with one row per exponent. Ties go to the smaller C.
    """
    spark = df.sparkSession
    examples = distinct_examples(
        df.withColumn("is_test", F.col("year") >= first_test_year), "is_test"
    )
    train = examples.where(~F.col("is_test"))
    test = examples.where("is_test")
    scaler = Scaler.fit(train)
    train_count = count_total_copies(train)
    test_count = count_total_copies(test)
    if not test_count:
        raise ValueError(f"there are no rows from {first_test_year} on to choose by")

    def run_trial(exponent: int) -> tuple[float, int, LinearModel]:
        model = fit_logistic(train, c=10.0**exponent, scaler=scaler)
        scored = with_prediction(test, model.to_column())
        return (
            scored.agg(weighted_mean(scored, cross_entropy())).first()[0],
            exponent,
            model,
        )

    trials = run_concurrently(spark, run_trial, exponents)
    _, best_exponent, best_model = min(trials, key=lambda trial: trial[:2])
    report = [
        (exponent, train_count, test_count, loss, exponent == best_exponent)
        for loss, exponent, _ in trials
    ]
    schema = "c_exponent int, train_rows long, test_rows long, log_loss double, chosen boolean"
    return best_model, create_small_df(spark, report, schema)
