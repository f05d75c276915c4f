"""The star schema and its upstream seed and staging steps."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.dates import utc_datetime, add_days
from gridtide.jobs import marts, refresh, seeds
from gridtide.operators import facts
from gridtide.plans.snapshot import TODAY, Snapshot


def build_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar and the registry as CSV seeds; read back and return the calendar."""
    seeds_dir = Snapshot(spark, data_dir).new_warehouse("seeds").seeds
    seeds.read_registry(spark, seeds_dir)
    return seeds.read_calendar(spark, seeds_dir)


def series_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series registry after a round trip through the CSV seed."""
    return seeds.read_registry(
        spark, Snapshot(spark, data_dir).new_warehouse("seeds").seeds
    )


def measure_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot current demand and operator forecast into one row per series and day."""
    return Snapshot(spark, data_dir).panel()


def weather_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current temperatures per series and day."""
    return Snapshot(spark, data_dir).weather()


def demand_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with the operator forecast, weather and calendar attributes."""
    return Snapshot(spark, data_dir).fact()


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five marts and return a summary of each written table."""
    return marts.describe_marts(_materialize_marts(Snapshot(spark, data_dir)))


def mart_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five marts and run their not-null and uniqueness tests."""
    return marts.check_marts(
        _materialize_marts(Snapshot(spark, data_dir), strict=False)
    )


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Write the fact table as of a week ago, refresh it, and return the changed rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    since = utc_datetime(add_days(today, -7))
    reading_logs = snapshot.read("demand_readings"), snapshot.read("weather_readings")
    old_fact = facts.demand_fact(
        *(facts.filter_by_ingestion_time(log, before=since) for log in reading_logs)
    )
    warehouse.fct_demand.create(old_fact, arranged=True)
    return refresh.refresh_fact(warehouse, *reading_logs, since)


def _materialize_marts(snapshot: Snapshot, strict: bool = True) -> dict[str, DataFrame]:
    warehouse = snapshot.new_warehouse("seeds")
    marts.build_marts(warehouse, marts.MartInputs.landed(snapshot), strict)
    return marts.read_marts(warehouse)
