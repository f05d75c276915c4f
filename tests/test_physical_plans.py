"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from gridtide.plans import accuracy, baselines, features, feeds, marts


@pytest.fixture
def explain(spark, data_dir, capsys):
    """Capture physical plans with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_physical_plan(plan):
        plan(session, data_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("plan", "n_shuffles"),
    [
        (feeds.demand_payload_rows, 0),
        (marts.measure_pivot, 1),
        (marts.demand_fact, 2),
        (features.feature_table, 3),
        (features.next_day_features, 3),
        (baselines.seasonal_naive_forecast, 2),
        (accuracy.prediction_accuracy, 2),
    ],
)
def test_number_of_shuffles(explain, plan, n_shuffles):
    assert len(re.findall(r"\bExchange ", explain(plan))) == n_shuffles


def test_readings_are_partially_aggregated_before_shuffle(explain):
    assert "partial_max" in explain(marts.measure_pivot).split("Exchange")[-1]


def test_all_lags_and_rolling_statistics_share_one_window(explain):
    assert explain(features.feature_table).count("Window [") == 1


def test_lookback_filter_is_pushed_down_to_both_scans(explain):
    plan = explain(features.next_day_features)
    assert "GreaterThanOrEqual(period,2025-05-06)" in plan
    assert "GreaterThanOrEqual(date,2025-05-06)" in plan
    assert "temp_max_c" not in plan


def test_evaluation_summary_pushes_down_date_and_type_filters(explain):
    plan = explain(accuracy.evaluation_summary)
    assert "GreaterThanOrEqual(period," in plan
    assert "EqualTo(type,D)" in plan
