"""Feature tables for training, backtesting and scoring."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtide import schemas
from gridtide.functions.dates import utc_datetime, add_days
from gridtide.jobs import refresh
from gridtide.jobs.daily import DRIFT_CHECK
from gridtide.operators import facts, features, next_day, point_in_time, splits
from gridtide.operators.features import FEATURE_LAYOUT
from gridtide.operators.periods import filter_to_date_bounds
from gridtide.plans.snapshot import TODAY, Snapshot
from gridtide.schemas import PANEL_KEY
from gridtide.sources import weather_feed


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with lags of 1, 2, 3, 7, 14 and 28 rows."""
    return features.with_lags(
        Snapshot(spark, data_dir).panel().select(*PANEL_KEY, "demand_mwh")
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling mean and standard deviation of demand over the preceding 7 and 28 rows."""
    features_df = features.with_demand_features(Snapshot(spark, data_dir).panel())
    return features_df.select(
        *PANEL_KEY, *features.ROLLING_MEANS, *features.ROLLING_STDS
    )


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days against a base of 18 degrees Celsius."""
    weather = Snapshot(spark, data_dir).weather()
    return features.with_context_features(weather.select(*PANEL_KEY, "temp_mean_c"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand fact table with all 19 model features."""
    return features.build_features(
        Snapshot(spark, data_dir).fact().select(*schemas.FEATURE_SOURCE)
    )


def training_split(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return two years of complete feature rows, holding out the last four weeks for validation."""
    split_df = splits.split_train_validation(
        Snapshot(spark, data_dir).training_extract(today)
    )
    return split_df.select(*PANEL_KEY, "split", "demand_mwh", *FEATURE_LAYOUT)


def category_encoding(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return the training categories with their codes, plus any validation-only categories."""
    return splits.build_category_codes(training_split(spark, data_dir, today))


def next_day_features(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Build the feature row used to predict each active series' next day."""
    history = next_day.filter_recent_history(Snapshot(spark, data_dir).fact(), today)
    return next_day.next_day_features(history).select(*PANEL_KEY, *FEATURE_LAYOUT)


def next_day_temperature(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return the best available temperature for the target date, along with its source."""
    forecasts = weather_feed.extract_daily_forecasts(
        Snapshot(spark, data_dir).parsed_responses()
    )
    return next_day.resolve_temperature(
        next_day_features(spark, data_dir, today), forecasts
    )


def backtest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the last 90 days of feature rows for a one-step-ahead backtest."""
    fact = Snapshot(spark, data_dir).fact()
    start, _ = splits.get_backtest_range(fact)
    return splits.build_backtest_features(fact, start).select(
        *PANEL_KEY, "demand_mwh", *FEATURE_LAYOUT
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Rebuild features as of scoring time on each of the last 90 days and join current actuals."""
    snapshot = Snapshot(spark, data_dir)
    reading_logs = snapshot.read("demand_readings"), snapshot.read("weather_readings")
    histories = point_in_time.build_point_in_time_histories(
        *reading_logs, utc_datetime(today, DRIFT_CHECK), splits.BACKTEST_DAYS
    )
    features_df = point_in_time.build_point_in_time_features(histories)
    actuals = filter_to_date_bounds(snapshot.measured_demand(), features_df)
    return features_df.join(actuals, PANEL_KEY, "left").selectExpr(
        "run_date",
        "ba_code",
        "date",
        "demand_mwh AS actual_demand_mwh",
        *FEATURE_LAYOUT
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Write the features as of a week ago, then refresh the rows affected by newer readings."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    readings = snapshot.read("demand_readings")
    since = utc_datetime(add_days(today, -7))
    refresh.store_features(
        warehouse, facts.filter_by_ingestion_time(readings, before=since)
    )
    return refresh.refresh_features(warehouse, readings, since).drop("demand_mwh")
