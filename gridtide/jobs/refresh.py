"""Incremental refresh of the fact and feature tables."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from gridtide.functions.dates import add_days
from gridtide.operators import facts, features
from gridtide.operators.dimensions import with_calendar
from gridtide.operators.next_day import LOOKBACK_DAYS
from gridtide.operators.periods import between, get_date_bounds
from gridtide.operators.revisions import DEMAND_VERSION_COLUMNS, WEATHER_VERSION_COLUMNS
from gridtide.session import materialize, run_concurrently
from gridtide.sources.tables import Table
from gridtide.sources.warehouse import Warehouse


def refresh_fact(
    warehouse: Warehouse,
    demand_log: DataFrame,
    weather_log: DataFrame,
    since: dt.datetime,
) -> DataFrame:
    """Merge readings ingested at or after ``since`` into the fact table and return the changes.

    The readings are also upserted into the raw tables, so the next mart rebuild keeps the changes.
    """
    new_demand = facts.filter_by_ingestion_time(demand_log, since)
    new_weather = facts.filter_by_ingestion_time(weather_log, since)
    dates = new_weather.select("date").union(new_demand.select("period"))
    affected_dates = materialize(dates.distinct())
    existing_fact = warehouse.fct_demand.read_parts_of(affected_dates)
    weather = between(weather_log, *get_date_bounds(affected_dates))
    changes, *_ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            facts.fact_changes(existing_fact, demand_log, weather, since)
        ),
        lambda: warehouse.demand_raw.upsert_latest(new_demand, DEMAND_VERSION_COLUMNS),
        lambda: warehouse.weather_raw.upsert_latest(
            new_weather, WEATHER_VERSION_COLUMNS
        ),
    )
    warehouse.fct_demand.merge(with_calendar(changes.drop("action")))
    return changes


def store_features(warehouse: Warehouse, demand_log: DataFrame) -> None:
    """Fully rebuild the lag and rolling feature table without shuffling the wide rows."""
    panel = facts.demand_panel(demand_log)
    warehouse.demand_features.overwrite(
        features.with_demand_features(panel), arranged=True
    )


def refresh_features(
    warehouse: Warehouse, demand_log: DataFrame, since: dt.datetime
) -> DataFrame:
    """Upsert and return the feature rows affected by readings ingested at or after ``since``."""
    feature_table = warehouse.demand_features
    new_readings = facts.filter_by_ingestion_time(demand_log, since)
    changes = materialize(
        features.feature_changes(
            _get_lookback_rows(feature_table, new_readings), new_readings
        )
    )
    feature_table.merge(changes)
    return changes


def _get_lookback_rows(feature_table: Table, new_readings: DataFrame) -> DataFrame:
    """Read each affected series from at least ``MAX_LOOKBACK_ROWS`` before its first new reading.

    A fixed lookback window usually covers those rows. Older history is read only for series with
    too few rows in that window, because they have gaps or started recently.
    """
    start_dates = materialize(
        new_readings.groupBy(col("respondent").alias("ba_code"))
        .agg(F.min("period").alias("first_new"))
        .withColumn("start", date_sub("first_new", LOOKBACK_DAYS))
    )
    earliest_new_date, _ = get_date_bounds(start_dates, "first_new")
    recent = feature_table.read(add_days(earliest_new_date, -LOOKBACK_DAYS)).join(
        start_dates, "ba_code"
    )
    recent = recent.filter("date >= start")
    lookback_counts = recent.filter("date < first_new").groupBy("ba_code").count()
    covered_series = lookback_counts.filter(col("count") >= features.MAX_LOOKBACK_ROWS)
    uncovered_series = materialize(
        start_dates.join(covered_series, "ba_code", "left_anti")
    )
    if uncovered_series.isEmpty():
        return recent
    return recent.unionByName(
        feature_table.read().join(uncovered_series, "ba_code").filter("date < start")
    )
