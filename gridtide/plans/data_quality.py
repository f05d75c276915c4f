"""Data quality checks for late, missing, revised or conflicting readings."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators import quality, revisions
from gridtide.plans.snapshot import Snapshot


def batch_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys duplicated within a single load, which a keyed merge would have to reject."""
    return revisions.find_key_conflicts(
        Snapshot(spark, data_dir).read("demand_readings")
    )


def revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile revisions by age to help size the daily reload window."""
    return revisions.revision_profile(Snapshot(spark, data_dir).read("demand_readings"))


def backfill_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series and dates whose values arrived or changed too late for the daily load."""
    return revisions.find_backfill_ranges(
        Snapshot(spark, data_dir).read("demand_readings")
    )


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' latest date and its lag behind the most recent data."""
    snapshot = Snapshot(spark, data_dir)
    return quality.compute_series_freshness(snapshot.fact(), snapshot.registry())


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series' demand, which its row-based lags skip over."""
    return quality.find_series_gaps(Snapshot(spark, data_dir).panel())


def suspect_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous current demand values, which distort lag features and accuracy metrics."""
    return quality.find_suspect_demand(Snapshot(spark, data_dir).measured_demand())
