"""Model tests on a small synthetic panel where demand depends on weekends and cold weather."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import col, rand, when

from gridtide import schemas
from gridtide.models import backtests, boosting, training
from gridtide.models.boosting import BoostingSettings, StoppingPoint
from gridtide.models.demand_model import DemandModel
from gridtide.models.encoding import holiday_effects
from gridtide.operators import facts, splits
from gridtide.operators.accuracy import PREDICTED
from gridtide.operators.features import DEMAND_FEATURES
from gridtide.schemas import PANEL_KEY
from gridtide.session import materialize
from tests.builders import (
    PANEL_SCHEMA,
    at,
    day,
    make_df,
    make_seasonal_readings,
    series,
    collect_tuples,
)
from tests.comparison import assert_same_rows

N_DAYS = 200
FAST_TRAINING_SETTINGS = BoostingSettings(
    learning_rate=0.4, max_depth=4, max_iterations=60, patience=3
)
TINY_MODEL_SETTINGS = BoostingSettings(max_iterations=2)


@pytest.fixture(scope="module")
def fact():
    demand, weather = make_seasonal_readings(N_DAYS)
    readings_dfs = make_df(schemas.DEMAND_READINGS, demand), make_df(
        schemas.WEATHER_READINGS, weather
    )
    return materialize(facts.demand_fact(*readings_dfs))


@pytest.fixture(scope="module")
def run(fact):
    return training.train(splits.split_train_validation(fact), FAST_TRAINING_SETTINGS)


@pytest.fixture(scope="module")
def model_path(run, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "first")
    run.model.save(path)
    return path


@pytest.mark.parametrize(
    ("errors", "best", "last"),
    [([5, 4, 3], 3, 3), ([5, 6, 4, 4, 7, 1], 3, 5), ([1, 1, 1, 0], 1, 3), ([2], 1, 1)],
)
def test_early_stopping_triggers_after_patience_iterations_without_improvement(
    errors, best, last
):
    assert boosting.stopping_point(errors, patience=2) == StoppingPoint(best, last)


def test_training_returns_model_from_best_iteration(run):
    curve = run.learning_curve().toArrow().to_pandas()
    assert list(curve.iteration) == list(
        range(1, run.best_iteration + FAST_TRAINING_SETTINGS.patience + 1)
    )
    assert list(curve.iteration[curve.is_best]) == [curve.valid_rmse.idxmin() + 1]
    assert run.metrics()["rmse"] == pytest.approx(curve.valid_rmse.min())
    assert curve.train_rmse.is_monotonic_decreasing


def test_best_iteration_has_substantially_lower_rmse_than_first(fact):
    shallow_settings = BoostingSettings(max_depth=2, max_iterations=25)
    curve_df = training.train(
        splits.split_train_validation(fact), shallow_settings
    ).learning_curve()
    valid_rmse = curve_df.toArrow().to_pandas().valid_rmse
    assert valid_rmse.min() < 0.8 * valid_rmse[0]


def test_incremental_boosting_fits_each_tree_once_and_matches_single_fit(
    run, monkeypatch
):
    settings = BoostingSettings(
        learning_rate=0.01, max_depth=2, max_iterations=11, patience=1
    )
    train_df, tree_counts = run.train_examples, []
    single_fit_rmse = boosting.rmse_by_iteration(
        boosting.fit_ensemble(train_df, settings, 11), train_df
    )
    original_fit = Estimator.fit

    def fit_and_count_trees(estimator, dataset):
        model = original_fit(estimator, dataset)
        tree_counts.append(getattr(model, "getNumTrees", 1))
        return model

    monkeypatch.setattr(Estimator, "fit", fit_and_count_trees)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 4)
    ensemble, stopping_point = boosting.fit_with_early_stopping(
        train_df, train_df, settings
    )
    assert (ensemble.getNumTrees, sum(tree_counts), stopping_point) == (
        11,
        11,
        StoppingPoint(11, 11),
    )
    assert boosting.rmse_by_iteration(ensemble, train_df) == pytest.approx(
        single_fit_rmse
    )

    tree_counts.clear()
    _, stopping_point = boosting.fit_with_early_stopping(
        train_df, run.valid_examples, FAST_TRAINING_SETTINGS
    )
    assert sum(tree_counts) == stopping_point.best + FAST_TRAINING_SETTINGS.patience


def test_training_without_validation_rows_raises(fact):
    with pytest.raises(ValueError, match="held-out"):
        training.train(
            splits.split_train_validation(fact, valid_days=0), TINY_MODEL_SETTINGS
        )


def test_metrics_match_validation_set_and_beat_seasonal_naive(run):
    predictions = run.model.predict(run.valid_rows).toArrow().to_pandas()
    model_ape, seasonal_naive_ape, operator_ape = (
        (predictions[name] - predictions.demand_mwh).abs() / predictions.demand_mwh
        for name in (PREDICTED, "demand_lag_7", "demand_forecast_mwh")
    )
    expected = {
        "n_train_rows": 4 * (N_DAYS - 28 - 28),
        "n_valid_rows": 4 * 28,
        "n_ba": 4,
        "mape": model_ape.mean(),
        "median_ape": model_ape.median(),
        "mape_per_ba_mean": model_ape.groupby(predictions.ba_code).mean().mean(),
        "operator_mape": operator_ape.mean(),
    }
    metrics = run.metrics()
    assert {name: metrics[name] for name in expected} == pytest.approx(expected)
    assert model_ape.median() < seasonal_naive_ape.median() / 2


def test_linear_start_has_lower_rmse_than_trees_only(fact):
    split_df = splits.split_train_validation(fact)
    linear_start_rmse, trees_only_rmse = (
        training.train(
            split_df, replace(TINY_MODEL_SETTINGS, linear_start=enabled)
        ).metrics()["rmse"]
        for enabled in (True, False)
    )
    assert linear_start_rmse < trees_only_rmse


@pytest.mark.parametrize("growth", [0.3, 5])
def test_predictions_scale_with_demand_level_shift(run, growth):
    scaled_df = run.valid_rows.withColumns(
        {name: col(name) * growth for name in DEMAND_FEATURES}
    )
    predictions = run.model.predict(scaled_df).toArrow().to_pandas()
    assert (predictions[PREDICTED] / predictions.demand_mwh).median() == pytest.approx(
        growth, rel=0.1
    )


def test_save_and_load_preserve_predictions(spark, run, model_path):
    loaded_model = DemandModel.load(spark, model_path)
    assert loaded_model.features == run.model.features
    assert collect_tuples(loaded_model.predict(run.valid_rows)) == collect_tuples(
        run.model.predict(run.valid_rows)
    )


def test_holiday_effects_handle_high_cardinality_and_missing_column(spark):
    holidays_df = spark.range(1500).selectExpr(
        "string(id) AS holiday_name",
        "double(id) AS demand_mwh",
        "4D AS demand_roll_mean_28",
    )
    assert dict(collect_tuples(holiday_effects(holidays_df))) == {
        str(n): n / 4 for n in range(1500)
    }
    assert collect_tuples(holiday_effects(holidays_df.drop("holiday_name"))) == []


def test_loading_partially_saved_model_raises(spark, tmp_path):
    (tmp_path / "trees").mkdir()
    with pytest.raises(FileNotFoundError):
        DemandModel.load(spark, str(tmp_path))


def test_training_with_insufficient_history_raises():
    with pytest.raises(ValueError, match="longer history"):
        training.train(
            splits.split_train_validation(make_df(PANEL_SCHEMA, series(range(20))))
        )


def test_model_is_invariant_to_row_order_and_operator_forecast(fact):
    def fit_and_predict(panel_df):
        labelled_df = splits.filter_labelled_rows(panel_df)
        return (
            training.fit(labelled_df, TINY_MODEL_SETTINGS)
            .predict(labelled_df)
            .select(*PANEL_KEY, PREDICTED)
        )

    perturbed_df = fact.withColumn("demand_forecast_mwh", rand(1)).orderBy(rand(2))
    assert_same_rows(fit_and_predict(perturbed_df), fit_and_predict(fact))


def test_walk_forward_predictions_have_no_target_leakage(fact):
    def run_backtest(panel_df):
        folds_df = backtests.walk_forward(
            panel_df, TINY_MODEL_SETTINGS, n_folds=2, fold_days=10
        )
        return folds_df.where(col("date") <= day(185)).select(
            *PANEL_KEY, "fold", PREDICTED
        )

    doubled_demand = when(col("date") >= day(185), 2).otherwise(1) * col("demand_mwh")
    assert_same_rows(
        run_backtest(fact.withColumn("demand_mwh", doubled_demand)), run_backtest(fact)
    )
