"""Baseline forecasts and their accuracy."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators import accuracy, baselines, weather_skill
from gridtide.plans.snapshot import Snapshot
from gridtide.sources import weather_feed

HORIZON_DAYS = 14


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks ahead by repeating each series' last demand value."""
    return baselines.naive_forecast(Snapshot(spark, data_dir).panel(), HORIZON_DAYS)


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks ahead by repeating each series' last week."""
    return baselines.seasonal_naive_forecast(
        Snapshot(spark, data_dir).panel(), HORIZON_DAYS
    )


def seasonal_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily accuracy of a baseline that lags demand by seven rows."""
    forecasts_with_actuals = baselines.seasonal_lag_forecast(
        Snapshot(spark, data_dir).panel()
    )
    return accuracy.daily_accuracy(accuracy.row_errors(forecasts_with_actuals))


def benchmark_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled error metrics for the operators' day-ahead forecasts."""
    return accuracy.operator_scores(Snapshot(spark, data_dir).panel())


def holdout_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive, seasonal and operator forecasts on the last four weeks."""
    return baselines.holdout_scores(Snapshot(spark, data_dir).panel())


def rolling_origin_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baselines at horizons of one to seven days, using each past day as an origin."""
    return baselines.rolling_origin_scores(Snapshot(spark, data_dir).panel())


def weather_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temperature forecasts with a persistence baseline by lead time."""
    snapshot = Snapshot(spark, data_dir)
    forecasts = weather_feed.extract_daily_forecasts(snapshot.parsed_responses())
    return weather_skill.compute_forecast_skill(forecasts, snapshot.weather())
