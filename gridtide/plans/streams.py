"""Streaming jobs, run until all available data in the landing folder is processed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtide.models.boosting import BoostingSettings
from gridtide.plans.scoring import QUICK_SETTINGS, saved_quick_model
from gridtide.plans.snapshot import TODAY, Snapshot
from gridtide.streaming import features, ingest, marts, scoring


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of readings into the demand table, dropping those that arrive too late."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    ingest.upsert_revisions(
        warehouse, snapshot.stream("demand_readings")
    ).awaitTermination()
    return warehouse.demand_raw.read()


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demand table from a stream of landed pages."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    ingest.ingest_pages(
        warehouse, snapshot.stream("demand_pages"), snapshot.registry()
    ).awaitTermination()
    return warehouse.demand_raw.read()


def stream_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the demand fact table from the demand and weather streams."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    demand = snapshot.stream("demand_readings")
    weather = snapshot.stream("weather_readings")
    marts.refresh_fact(warehouse, demand, weather).awaitTermination()
    return warehouse.fct_demand.read()


def stream_accuracy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily accuracy as actuals arrive and are revised."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    readings = snapshot.stream("demand_readings")
    marts.refresh_accuracy(
        warehouse, readings, snapshot.predictions()
    ).awaitTermination()
    return warehouse.agg_prediction_accuracy_daily.read()


def stream_next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each series' next-day lag and rolling features from a stream of readings."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    features.refresh_next_day_features(
        warehouse, snapshot.stream("demand_readings")
    ).awaitTermination()
    return warehouse.next_day_features.read()


def stream_score_instances(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = TODAY,
    settings: BoostingSettings = QUICK_SETTINGS,
) -> DataFrame:
    """Score every what-if record exactly once as its request arrives."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    model_path = saved_quick_model(snapshot.fact(), today, settings)
    requests = snapshot.stream("scoring_requests")
    scoring.score_requests(warehouse, requests, model_path).awaitTermination()
    return warehouse.scored_instances.read()
