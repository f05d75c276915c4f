"""Forecast dashboard datasets, computed in batch for all series or all requests."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtide import schemas
from gridtide.operators import accuracy, dimensions, governance, lookups
from gridtide.plans.snapshot import TODAY, Snapshot


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked series, numbered in name order."""
    return dimensions.series_catalog(Snapshot(spark, data_dir).registry())


def series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of every series named in a history or forecast request."""
    snapshot = Snapshot(spark, data_dir)
    requests = lookups.filter_by_route(
        snapshot.read("lookup_requests"), lookups.HISTORY_ROUTE, lookups.FORECAST_ROUTE
    )
    return lookups.filter_requested_series(
        snapshot.fact().select(*schemas.FEATURE_SOURCE), requests
    )


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rows of the requested series for each history request."""
    snapshot = Snapshot(spark, data_dir)
    requests = lookups.filter_by_route(
        snapshot.read("lookup_requests"), lookups.HISTORY_ROUTE
    )
    return lookups.look_up_history(requests, snapshot.panel())


def recent_accuracy(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return the last 90 days of predictions and actuals for each accuracy request."""
    snapshot = Snapshot(spark, data_dir)
    requests = lookups.filter_by_route(
        snapshot.read("lookup_requests"), lookups.ACCURACY_ROUTE
    )
    errors = accuracy.prediction_errors(
        accuracy.filter_recent(snapshot.predictions(), today), snapshot.panel()
    )
    return lookups.look_up_accuracy(requests, errors)


def forecast_timeline(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return chart data per series: recent demand, past predictions and the next forecast."""
    snapshot = Snapshot(spark, data_dir)
    return lookups.forecast_timeline(snapshot.panel(), snapshot.predictions(), today)


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest training run and whether it outperformed the operator forecasts."""
    return governance.scorecard(Snapshot(spark, data_dir).model_runs())
