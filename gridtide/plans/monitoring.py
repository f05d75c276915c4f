"""Feature drift monitoring, and retraining and promotion decisions based on the logs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.dates import utc_datetime
from gridtide.jobs import monitoring
from gridtide.jobs.daily import DRIFT_CHECK
from gridtide.operators import drift, governance
from gridtide.operators.features import NUMERIC_FEATURES, build_features
from gridtide.operators.periods import between
from gridtide.plans.snapshot import TODAY, Snapshot


def drift_check(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Log each numeric feature's drift over the last 30 days relative to the preceding year."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse("model_monitoring")
    return monitoring.check_drift(
        warehouse, snapshot.fact(), utc_datetime(today, DRIFT_CHECK)
    )


def approx_feature_drift(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute drift with approximate deciles, which needs fewer passes over a very large panel."""
    features_df = drift.features_per_window(Snapshot(spark, data_dir).fact(), today)
    return drift.approximate_feature_drift(features_df, NUMERIC_FEATURES)


def psi_bins(spark: SparkSession, data_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Break down each feature's drift by PSI bin, with lags computed over the full history."""
    features_df = build_features(between(Snapshot(spark, data_dir).fact(), None, today))
    return drift.feature_bins(
        drift.DEFAULT_WINDOWS.mark(features_df, today), NUMERIC_FEATURES
    )


def drift_by_series(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute demand and temperature drift per series."""
    return drift.series_drift(
        drift.DEFAULT_WINDOWS.mark(Snapshot(spark, data_dir).fact(), today)
    )


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical monthly drift to distinguish seasonality from real distribution shifts."""
    return drift.monthly_drift(Snapshot(spark, data_dir).fact())


def latest_drift_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged drift check."""
    return governance.latest_drift_check(Snapshot(spark, data_dir).drift_checks())


def retrain_trigger(
    spark: SparkSession,
    data_dir: str,
    min_drifted: int = governance.MIN_DRIFTED_FEATURES,
    mape_threshold: float = governance.MAPE_THRESHOLD,
    force: bool = False,
) -> DataFrame:
    """Decide whether to retrain based on the latest drift check and the latest training run."""
    snapshot = Snapshot(spark, data_dir)
    checks = snapshot.drift_checks()
    runs = snapshot.model_runs()
    return governance.retrain_decision(checks, runs, min_drifted, mape_threshold, force)


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logged runs pass the promotion threshold and the serving model after each."""
    return governance.promotion_history(Snapshot(spark, data_dir).model_runs())
