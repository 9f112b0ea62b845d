"""Test the models against a NumPy reference solver for the same objective and on holdout data."""

import math
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from tardywing import plans
from tardywing.daily import stages
from tardywing.models.evaluation import class_report, forecast_metrics
from tardywing.models.features import FEATURES, NoTrainingRowsError, Scaler
from tardywing.models.linear import PROBABILITIES, LinearModel
from tardywing.models.predeparture import SCHEDULE_COLUMNS, with_forecast
from tardywing.models.refit import refit
from tardywing.models.registry import ModelRegistry, latest_model, with_model_as_of
from tardywing.plans import facts_sql
from tardywing.plans.shared_sql import LABELLED
from tardywing.schemas import SAVED_MODELS_SCHEMA
from tardywing.session import create_small_df
from tardywing.sources.datasets import read_input
from tardywing.streaming.training import OnlineTrainer
from tests.support import NAN, row_multiset, flight, run_sql, write_rows, write_tables

EXAMPLES_SCHEMA = (
    "month int, dep_delay double, arr_delay double, target int, copies long"
)


@dataclass
class ReferenceDataset:
    """In-memory labelled dataset with a reference implementation of multinomial logistic regression."""

    rows: pd.DataFrame

    @classmethod
    def read(cls, data_dir):
        sql = f"WITH {LABELLED} SELECT year, month, dep_delay, arr_delay, target FROM labelled"
        return cls(run_sql(data_dir, sql).to_pandas())

    def where(self, condition):
        return ReferenceDataset(self.rows.query(condition))

    def scaler(self):
        features = self.rows[list(FEATURES)]
        return Scaler(tuple(features.mean()), tuple(features.std(ddof=0).replace(0, 1)))

    def inputs(self, scaler):
        standardised = (
            self.rows[list(FEATURES)].to_numpy() - scaler.means
        ) / scaler.scales
        return np.column_stack([standardised, np.ones(len(self.rows))])

    def log_probabilities(self, model):
        logits = self.inputs(model.scaler) @ model.weights.T
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def losses(self, model):
        return -self.log_probabilities(model)[
            np.arange(len(self.rows)), self.rows.target
        ]

    def objective(self, model, c=1.0):
        return self.losses(model).sum() + (model.coefficients**2).sum() / (2 * c)

    def accuracy(self, model):
        return (self.log_probabilities(model).argmax(axis=1) == self.rows.target).mean()

    def minimiser(self, scaler=None, c=1.0):
        """Fit a model to convergence using Newton's method with a finite-difference Hessian."""
        scaler = scaler or self.scaler()

        def compute_gradient(weights):
            model = LinearModel(scaler, weights.reshape(3, 4))
            errors = np.exp(self.log_probabilities(model)) - np.eye(3)[self.rows.target]
            return (
                errors.T @ self.inputs(scaler) + model.weights * [1, 1, 1, 0] / c
            ).ravel()

        weights = np.zeros(12)
        for _ in range(40):
            gradient = compute_gradient(weights)
            if np.abs(gradient).max() < 1e-6:
                return LinearModel(scaler, weights.reshape(3, 4))
            hessian = (
                np.array(
                    [
                        compute_gradient(weights + delta) - gradient
                        for delta in 1e-6 * np.eye(12)
                    ]
                )
                / 1e-6
            )
            weights = weights - np.linalg.lstsq(hessian, gradient, rcond=1e-7)[0]
        raise AssertionError("the minimiser did not converge")


@pytest.fixture(scope="module")
def examples(simulated_dir):
    return ReferenceDataset.read(simulated_dir)


def model_from_result(result, scaler):
    return LinearModel(
        scaler, result[[*(f"coef_{name}" for name in FEATURES), "intercept"]].to_numpy()
    )


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    scaler = Scaler.fit(
        create_small_df(
            spark,
            [(1, 0.1, 0.0, 0, 1), (2, 0.1, 0.0, 0, 1), (3, 0.1, 3.0, 0, 1)],
            EXAMPLES_SCHEMA,
        )
    )
    assert scaler.means == (2, 0.1, 1)
    assert scaler.scales == pytest.approx((math.sqrt(2 / 3), 1, math.sqrt(2)))
    with pytest.raises(NoTrainingRowsError):
        Scaler.fit(create_small_df(spark, [], EXAMPLES_SCHEMA))


def test_class_report_matches_hand_computed_metrics(spark):
    scored_df = create_small_df(
        spark, [(0, 0), (0, 1), (1, 1), (2, 1)], "target int, prediction int"
    )
    expected = [
        (1, 1 / 2, 2 / 3, 2),
        (1 / 3, 1, 1 / 2, 1),
        (0, 0, 0, 1),
        (4 / 9, 1 / 2, 7 / 18, 4),
        (7 / 12, 1 / 2, 11 / 24, 4),
        (1 / 2, 1 / 2, 1 / 2, 4),
    ]
    assert np.allclose([row[1:] for row in class_report(scored_df).collect()], expected)


def test_feature_importance_matches_reference_coefficients(
    spark, simulated_dir, examples
):
    result = plans.feature_importance(spark, simulated_dir).toPandas()
    expected = examples.minimiser().coefficients

    assert result.coefficient.to_numpy() == pytest.approx(
        expected.ravel(), abs=0.01 * np.abs(expected).max()
    )
    assert np.allclose(
        result.importance,
        result.coefficient.abs().groupby(result.feature).transform("mean"),
    )
    assert (
        result.importance_rank.tolist()
        == result.importance.rank(method="dense", ascending=False).tolist()
    )


def test_warm_start_converges_and_saves_new_version(
    spark, simulated_dir, examples, tmp_path
):
    saved_models = read_input(spark, simulated_dir, "saved_models")
    _, initial_model = latest_model(saved_models)

    result = plans.warm_start_retrain(spark, simulated_dir, str(tmp_path)).toPandas()

    final_model = model_from_result(result, initial_model.scaler)
    assert result.start_objective.tolist() == pytest.approx(
        [examples.objective(initial_model)] * 3
    )
    assert result.end_objective.tolist() == pytest.approx(
        [examples.objective(final_model)] * 3
    )
    assert examples.objective(final_model) <= 1.0001 * examples.objective(
        examples.minimiser(initial_model.scaler)
    )
    versions = ModelRegistry(spark, str(tmp_path / "model_versions")).versions()
    assert versions.count() == saved_models.count() + 1
    assert np.array_equal(latest_model(versions)[1].weights, final_model.weights)


def test_refit_converges_from_poor_initial_weights(spark):
    rows = [
        (1, float(delay), 0.0, int(delay >= 0) + int(delay > 15), 1)
        for delay in range(-30, 60)
    ]
    reference = ReferenceDataset(
        pd.DataFrame(rows, columns=[*FEATURES, "target", "copies"])
    )
    optimum = reference.minimiser()

    _, result = refit(
        create_small_df(spark, rows, EXAMPLES_SCHEMA).coalesce(1),
        LinearModel(optimum.scaler, -100 * optimum.weights),
    )

    assert result.objective == pytest.approx(reference.objective(optimum), rel=1e-4)


def test_backtest_matches_reference_for_each_year(spark, simulated_dir, examples):
    results = plans.backtest_delay_model(
        spark, simulated_dir, first_year=2023, last_year=2025
    ).collect()

    assert [row.test_year for row in results] == [2023, 2024]
    for row in results:
        train = examples.where(f"year < {row.test_year}")
        test = examples.where(f"year == {row.test_year}")
        assert (row.train_rows, row.test_rows) == (len(train.rows), len(test.rows))
        assert row.accuracy == pytest.approx(
            test.accuracy(train.minimiser()), abs=0.002
        )


def test_tuning_matches_reference_and_saves_best_model(
    spark, simulated_dir, examples, tmp_path
):
    train = examples.where("year < 2023")
    test = examples.where("year >= 2023")

    results = plans.tune_delay_model(spark, simulated_dir, str(tmp_path)).collect()

    expected = {
        exponent: test.losses(train.minimiser(c=10.0**exponent)).mean()
        for exponent in range(-2, 2)
    }
    assert {row.c_exponent: row.log_loss for row in results} == pytest.approx(
        expected, rel=0.01
    )
    assert [row.c_exponent for row in results if row.chosen] == [
        min(expected, key=expected.get)
    ]
    saved_model = LinearModel.load(spark, str(tmp_path / "tuned_model"))
    assert test.losses(saved_model).mean() == pytest.approx(
        min(row.log_loss for row in results)
    )


def test_pair_model_is_evaluated_on_20_percent_holdout(spark, simulated_dir):
    pair_count = len(
        run_sql(simulated_dir, f"{facts_sql.MERGED_PAIRS} WHERE month IS NOT NULL")
    )
    report = plans.train_delay_model(spark, simulated_dir).toPandas().set_index("label")

    assert (
        report.support[["early", "on_time", "late"]].sum()
        == report.support["accuracy"]
        == math.ceil(pair_count / 5)
    )
    assert report.recall["weighted_avg"] == pytest.approx(report.recall["accuracy"])
    assert report.recall["accuracy"] >= 0.85


def test_daily_model_is_registered_once_and_served(
    spark, simulated_dir, tmp_path, monkeypatch
):
    flights = pq.read_table(f"{simulated_dir}/flights.parquet").to_pylist()
    saved_models = pq.read_table(f"{simulated_dir}/saved_models.parquet").to_pylist()
    now = datetime(2025, 2, 1)
    output_dir = str(tmp_path / "output")
    for model_id, saved_at in [(90, now), (80, datetime(2030, 1, 1))]:
        saved_models.append(
            saved_models[0] | {"model_id": model_id, "saved_at": saved_at}
        )
    staged_flights = [
        row | {"year": 2022, "day": 1} for row in flights[:: len(flights) // 600]
    ]
    data_dir = write_tables(
        tmp_path,
        flights=flights,
        staged_flights=staged_flights,
        weather=[],
        saved_models=saved_models,
    )
    registry = ModelRegistry(spark, f"{output_dir}/model_versions")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(stages, "fit_with_holdout", lambda *_: 1 / 0)
        plans.serve_daily_model(spark, data_dir, output_dir, now)
    assert registry.versions().count() == len(saved_models)

    for _ in range(2):
        scored = plans.serve_daily_model(spark, data_dir, output_dir, now).toPandas()

    assert (
        set(scored.model_id) == {91}
        and registry.versions().count() == len(saved_models) + 1
    )
    total_delay = scored.dep_delay + scored.arr_delay
    assert (
        scored.prediction == (total_delay >= 0).astype(int) + (total_delay > 15)
    ).mean() >= 0.97
    holdout_metrics = (
        spark.read.parquet(f"{output_dir}/{stages.MODEL_REPORT}")
        .where("label = 'accuracy'")
        .first()
    )
    assert holdout_metrics.support >= 20_000 / 5 and holdout_metrics.recall >= 0.97


def test_forest_accounts_for_duplicate_rows_near_class_boundaries(
    spark, data_root, tmp_path
):
    boundary_delays = [(20.0, -21.0), (-10.0, 26.0), (30.0, -15.0)]
    flights = pq.read_table(data_root / "sf0.001" / "flights.parquet").to_pylist()
    flights += [
        flight(*delays, year=2015 + i % 10)
        for delays in boundary_delays
        for i in range(1_500)
    ]

    result = plans.forest_delay_model(
        spark, write_tables(tmp_path, flights=flights)
    ).toPandas()

    is_correct = result.prediction == result.target
    assert (
        is_correct.mean() >= 0.93
        and is_correct.groupby(result.target).mean().min() >= 0.7
    )


@pytest.mark.parametrize(
    "job",
    [plans.train_flight_model, plans.forest_delay_model, plans.boosted_delay_model],
)
def test_reloaded_model_predicts_every_class_in_holdout_years(
    spark, simulated_dir, examples, job
):
    result = job(spark, simulated_dir).toPandas()
    is_correct = result.prediction == result.target

    assert len(result) == len(examples.where("year >= 2023").rows)
    assert is_correct.mean() >= 0.98
    assert is_correct.groupby(result.target).mean().min() >= 0.9


def test_forecast_beats_class_priors_and_scores_all_flights(
    spark, simulated_dir, awkward_dir, examples, tmp_path
):
    result = plans.predeparture_delay_model(
        spark, simulated_dir, str(tmp_path)
    ).toPandas()

    true_class_probs = result[list(PROBABILITIES)].to_numpy()[
        np.arange(len(result)), result.target
    ]
    class_priors = examples.where("year < 2023").rows.target.value_counts(
        normalize=True
    )
    assert (
        -np.log(true_class_probs).mean() < -np.log(class_priors[result.target]).mean()
    )
    late_scores = result.p_late[result.target == 2].to_numpy()
    other_scores = result.p_late[result.target != 2].to_numpy()
    assert (late_scores[:, None] > other_scores).mean() >= 0.62

    model = PipelineModel.load(str(tmp_path / "predeparture_model"))
    unseen_df = read_input(spark, awkward_dir, "flights").select(*SCHEDULE_COLUMNS)
    forecast = with_forecast(
        unseen_df, read_input(spark, awkward_dir, "weather"), model
    ).toPandas()[list(PROBABILITIES)]
    assert len(forecast) == unseen_df.count()
    assert (forecast > 0).all(axis=None) and np.allclose(forecast.sum(axis=1), 1)


def test_forecast_metrics_match_hand_computed_values(spark):
    rows = [
        (1, 2, 0.1, 0.1, 0.8),
        (1, 2, 0.3, 0.3, 0.4),
        (1, 0, 0.3, 0.3, 0.4),
        (1, 0, 0.5, 0.4, 0.1),
    ]
    forecast = create_small_df(
        spark,
        rows,
        "year int, target int, p_early double, p_on_time double, p_late double",
    )
    expected = (1, 4, -math.log(0.8 * 0.4 * 0.3 * 0.5) / 4, math.log(2), 3.5 / 4)
    assert tuple(forecast_metrics(forecast, "year").first()) == pytest.approx(expected)


def test_forecast_beats_baseline_in_each_holdout_year(spark, simulated_dir):
    yearly_metrics = plans.predeparture_model_skill(spark, simulated_dir).collect()
    assert {row.year for row in yearly_metrics} == {2023, 2024}
    assert all(
        row.log_loss < row.constant_log_loss and row.late_auc > 0.6
        for row in yearly_metrics
    )


def test_online_model_trains_on_each_batch_exactly_once(
    spark, simulated_dir, examples, tmp_path
):
    result = plans.stream_online_training(
        spark, simulated_dir, str(tmp_path)
    ).toPandas()

    assert len(list(tmp_path.glob("online_training/checkpoint/commits/[0-9]*"))) >= 3
    assert result.rows_seen.tolist() == np.bincount(examples.rows.target).tolist()
    assert (
        examples.accuracy(model_from_result(result, Scaler((0, 0, 0), (1, 1, 1))))
        >= 0.98
    )

    trainer = OnlineTrainer(spark, str(tmp_path / "online_training"))
    trainer.write_batch(
        trainer.prepare(read_input(spark, simulated_dir, "flights")), batch_no=2
    )
    assert (
        plans.stream_online_training(spark, simulated_dir, str(tmp_path))
        .toPandas()
        .equals(result)
    )


def test_online_training_resumes_when_new_file_arrives(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    for name, delays in (("day one", [-9.0, -5.0, 3.0]), ("day two", [40.0, NAN])):
        write_rows(
            input_dir / "flights.parquet" / f"{name}.parquet",
            "flights",
            map(flight, delays),
        )
        model = plans.stream_online_training(
            spark, str(input_dir), output_dir, batches=2
        )
    assert [row.rows_seen for row in model.collect()] == [2, 1, 1]


def test_running_scorer_switches_to_each_retrained_model(
    spark, simulated_dir, examples
):
    initial_model_id, _ = latest_model(read_input(spark, simulated_dir, "saved_models"))

    results = (
        plans.event_driven_retraining(spark, simulated_dir)
        .orderBy("first_received_at")
        .collect()
    )

    assert (
        len(results) == 3
        and initial_model_id
        == results[0].model_id
        < results[1].model_id
        < results[2].model_id
    )
    assert sum(row.flights for row in results) == len(examples.rows)
    assert results[-1].accuracy > max(results[0].accuracy, 0.97)
    assert not spark.streams.active


def test_flights_are_unscored_without_saved_models(spark, awkward_dir):
    flights = read_input(spark, awkward_dir, "flights")
    versions = create_small_df(spark, [], SAVED_MODELS_SCHEMA)
    assert row_multiset(
        with_model_as_of(flights, versions, "received_at").select("model_id")
    ) == {(None,): flights.count()}
    with pytest.raises(LookupError):
        latest_model(versions)
