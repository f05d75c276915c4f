"""Loads and upserts. Each plan returns the target table after the load."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_micros

from gridtide import schemas
from gridtide.functions.dates import utc_datetime
from gridtide.jobs import bootstrap, ingest
from gridtide.jobs.daily import DEMAND_LOAD, WEATHER_LOAD
from gridtide.operators import facets, upserts
from gridtide.operators.fetching import HISTORY_START
from gridtide.plans.snapshot import TODAY, Snapshot
from gridtide.schemas import DEMAND_KEY, PANEL_KEY
from gridtide.session import materialize
from gridtide.sources import demand_feed, weather_feed

FULL_BACKFILL = ingest.LoadRange(start=HISTORY_START)


def ingest_demand_daily(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Merge the last 15 days of landed demand into the stored readings."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse("demand_raw")
    pages = snapshot.read("demand_pages")
    run_time = utc_datetime(today, DEMAND_LOAD)
    ingest.ingest_demand(warehouse, pages, snapshot.registry(), run_time)
    return warehouse.demand_raw.read()


def ingest_demand_backfill(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Merge all landed demand since 2019, including revisions outside the daily load window."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse("demand_raw")
    pages = snapshot.read("demand_pages")
    run_time = utc_datetime(today, DEMAND_LOAD)
    ingest.ingest_demand(warehouse, pages, snapshot.registry(), run_time, FULL_BACKFILL)
    return warehouse.demand_raw.read()


def ingest_weather_daily(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Merge the last 15 days of observed weather, then rebuild the marts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse(
        "seeds", "demand_raw", "weather_raw", "prediction_log"
    )
    responses = snapshot.read("weather_responses")
    run_time = utc_datetime(today, WEATHER_LOAD)
    ingest.ingest_weather(warehouse, responses, snapshot.registry(), run_time)
    return warehouse.weather_raw.read()


def ingest_weather_backfill(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Merge all observed weather since 2019 without rebuilding the marts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse("weather_raw")
    responses = snapshot.read("weather_responses")
    run_time = utc_datetime(today, WEATHER_LOAD)
    ingest.ingest_weather(
        warehouse,
        responses,
        snapshot.registry(),
        run_time,
        FULL_BACKFILL,
        skip_marts=True,
    )
    return warehouse.weather_raw.read()


def first_load(spark: SparkSession, data_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Bootstrap a warehouse from the two feeds alone and return the initial demand fact table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    bootstrap.run_initial_load(warehouse, snapshot, utc_datetime(today, DEMAND_LOAD))
    return warehouse.fct_demand.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the mean temperature, which the model uses; report each key's merge action."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.new_warehouse("weather_raw").weather_raw
    latest = weather_feed.get_latest_observations(snapshot.parsed_responses())
    batch = materialize(latest.select(*PANEL_KEY, "temp_mean_c", "ingested_at"))
    actions = upserts.classify_merge_actions(table.read(), batch, PANEL_KEY)
    table.merge(batch)
    return table.read().join(actions, PANEL_KEY, "left").fillna({"action": "kept"})


def latest_wins_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed demand by fetch time, so that a stale page cannot overwrite a revision."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.new_warehouse("demand_raw").demand_raw
    entries = demand_feed.entries(snapshot.parsed_pages())
    batch = materialize(facets.latest_kept_readings(entries, snapshot.registry()))
    table.upsert_latest(batch, ["ingested_at"])
    join_keys = [*DEMAND_KEY, "ingested_at"]
    # Rows ingested before the batch's earliest fetch cannot come from it, so they skip the join.
    stored = table.read()
    ingested_micros = unix_micros("ingested_at")
    predates_batch = coalesce(
        ingested_micros < lit(batch.agg(F.min(ingested_micros)).first()[0]), lit(True)
    )
    return (
        stored.filter(~predates_batch)
        .join(batch.select(*join_keys, lit("new").alias("origin")), join_keys, "left")
        .unionByName(stored.filter(predates_batch), allowMissingColumns=True)
        .select(
            *schemas.DEMAND_READINGS, coalesce("origin", lit("old")).alias("origin")
        )
    )
