"""Request planning, payload parsing and validation for the demand and weather feeds."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtide.jobs import ingest
from gridtide.operators import fetching
from gridtide.plans.snapshot import TODAY, Snapshot
from gridtide.session import new_run_dir
from gridtide.sources import demand_feed, weather_feed


def fetch_plan(spark: SparkSession, data_dir: str, today: dt.date = TODAY) -> DataFrame:
    """Plan today's requests to both feeds, with a longer lookback for new or stale series."""
    snapshot = Snapshot(spark, data_dir)
    reading_logs = snapshot.read("demand_readings"), snapshot.read("weather_readings")
    return fetching.build_fetch_plan(snapshot.registry(), *reading_logs, today)


def demand_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid entry of the landed demand pages into a typed row."""
    return demand_feed.entries(Snapshot(spark, data_dir).parsed_pages())


def demand_page_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which paginated demand requests are complete and which must be refetched."""
    return demand_feed.compute_request_status(Snapshot(spark, data_dir).parsed_pages())


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entries missing from incomplete demand requests, so only those are refetched."""
    return demand_feed.find_missing_pages(Snapshot(spark, data_dir).parsed_pages())


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the demand entries of the selected types and zones; count all entries by outcome."""
    snapshot = Snapshot(spark, data_dir)
    path = new_run_dir(spark, "kept-entries")
    return ingest.export_kept_entries(
        snapshot.read("demand_pages"), snapshot.registry(), path
    )


def weather_actual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed temperatures, one row per archive response and day."""
    return weather_feed.extract_daily_observations(
        Snapshot(spark, data_dir).parsed_responses()
    )


def weather_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one week of each temperature forecast, separately from observed weather."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    ingest.ingest_weather_forecasts(warehouse, snapshot.read("weather_responses"))
    return warehouse.weather_forecasts.read()


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid payloads from both feeds and return them with their rejection reasons."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    ingest.quarantine_payloads(
        warehouse, snapshot.read("demand_pages"), snapshot.read("weather_responses")
    )
    return warehouse.quarantine.read().drop("body")
