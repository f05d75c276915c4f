"""Accuracy metrics for logged predictions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtide.jobs.dashboard import export_accuracy_feed
from gridtide.operators import accuracy, intervals
from gridtide.plans.snapshot import TODAY, Snapshot
from gridtide.session import new_run_dir


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction with its actual and its errors."""
    snapshot = Snapshot(spark, data_dir)
    return accuracy.prediction_errors(snapshot.predictions(), snapshot.panel())


def daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily MAE, MAPE and RMSE across all series."""
    return accuracy.daily_accuracy(prediction_accuracy(spark, data_dir))


def accuracy_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily accuracy as a JSON feed for charts and read it back."""
    path = new_run_dir(spark, "accuracy-feed")
    return export_accuracy_feed(daily_accuracy(spark, data_dir), path)


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the whole prediction log into one row of accuracy metrics."""
    snapshot = Snapshot(spark, data_dir)
    predictions_with_actuals = accuracy.join_actuals(
        snapshot.predictions(), snapshot.measured_demand()
    )
    return accuracy.overall_scores(predictions_with_actuals)


def mape_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per series, since large regions dominate the pooled metrics."""
    snapshot = Snapshot(spark, data_dir)
    predictions_with_actuals = accuracy.join_actuals(
        snapshot.predictions(), snapshot.measured_demand()
    )
    return accuracy.series_scores(predictions_with_actuals)


def series_accuracy_summary(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute MAE and MAPE per series over the last 90 days."""
    snapshot = Snapshot(spark, data_dir)
    recent_predictions = accuracy.filter_recent(snapshot.predictions(), today)
    return accuracy.series_accuracy(
        accuracy.prediction_errors(recent_predictions, snapshot.measured_demand())
    )


def model_vs_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of model predictions and operator forecasts per series."""
    snapshot = Snapshot(spark, data_dir)
    return accuracy.model_vs_operator(snapshot.predictions(), snapshot.panel())


def accuracy_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how demand revisions have changed each day's MAPE since it was first reported."""
    snapshot = Snapshot(spark, data_dir)
    return accuracy.restatement(
        snapshot.predictions(), snapshot.read("demand_readings")
    )


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the series that are covered, missing or duplicated in each day's accuracy metrics."""
    snapshot = Snapshot(spark, data_dir)
    return accuracy.coverage(snapshot.predictions(), snapshot.panel())


def accuracy_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down prediction errors by day type (holiday, weekend, workday) and temperature."""
    snapshot = Snapshot(spark, data_dir)
    return accuracy.accuracy_by_conditions(snapshot.predictions(), snapshot.fact())


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% interval for each logged prediction and flag whether it covers the actual."""
    snapshot = Snapshot(spark, data_dir)
    return intervals.prediction_intervals(
        snapshot.predictions(), snapshot.measured_demand()
    )
