"""Deduplicate the reading logs and analyze their revision history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    lag,
    max_by,
    struct,
    unix_micros,
    when,
)

from gridtide import schemas
from gridtide.functions.dates import utc_date
from gridtide.operators import skew
from gridtide.operators.ordering import with_global_row_number
from gridtide.schemas import DEMAND_KEY

# Deduplication keeps the latest demand reading, breaking ties by highest value (nulls sort lowest).
DEMAND_VERSION_COLUMNS = ["ingested_at", "value"]
WEATHER_VERSION_COLUMNS = ["ingested_at"]

# Each daily load fetches yesterday and refetches this many preceding days.
REVISION_WINDOW_DAYS = 14


def latest_reading(condition: Column | None = None) -> Column:
    """Return an aggregate for the latest ``(ingested_at, value)`` matching ``condition``.

    The struct is null if no reading matches, which distinguishes a missing reading from a
    retracted (null) value.
    """
    version = struct(*DEMAND_VERSION_COLUMNS)
    return F.max(version if condition is None else when(condition, version))


def first_reading() -> Column:
    """Return an aggregate for the earliest ingested value, breaking ties by highest value."""
    return F.max(struct(-unix_micros("ingested_at"), "value"))["value"]


def age_days() -> Column:
    """Return the number of days from a demand reading's period to its ingestion."""
    return datediff(utc_date("ingested_at"), "period")


def is_within_revision_window(window_days: int = REVISION_WINDOW_DAYS) -> Column:
    """Check whether a demand reading was ingested while the daily load still covered its period."""
    return age_days() <= window_days + 1


def current_demand(readings: DataFrame) -> DataFrame:
    """Return the latest reading per series, type and day, even if its value is null."""
    return (
        readings.groupBy(*DEMAND_KEY)
        .agg(latest_reading().alias("latest"))
        .select("period", "respondent", "type", "latest.value", "latest.ingested_at")
    )


def current_weather(readings: DataFrame) -> DataFrame:
    """Return the latest reading per series and day, even if its temperatures are null."""
    latest_temps = [
        max_by(name, "ingested_at").alias(name) for name in schemas.TEMPERATURES
    ]
    return (
        readings.groupBy("ba_code", "date")
        .agg(*latest_temps, F.max("ingested_at").alias("ingested_at"))
        .select(*schemas.WEATHER_READINGS)
    )


def find_key_conflicts(readings: DataFrame) -> DataFrame:
    """Find duplicate keys within a single load and flag those with conflicting values."""
    load_key = ["ingested_at", "respondent", "type", "period"]
    if skew.find_hot_keys(readings, load_key, skew.HOT_KEY_ROW_THRESHOLD) is None:
        # Share one shuffle between both aggregations. Hot keys would need partial aggregation first.
        readings = readings.repartition(*load_key)
    return (
        readings.groupBy(*load_key, "value")
        .count()
        .groupBy(*load_key)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("n_rows") > 1)
        .withColumn("conflicting", col("n_values") > 1)
    )


def revision_profile(
    readings: DataFrame, hot_key_rows: int = skew.HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Summarize revision frequency and magnitude by reading type and age in days."""
    value, previous = col("value"), col("before")
    is_revised = previous.isNotNull() & ~previous["value"].eqNullSafe(value)
    return (
        build_version_history(readings, hot_key_rows)
        .groupBy("type", age_days().alias("age_days"))
        .agg(
            count("*").alias("n_versions"),
            count_if(previous.isNull()).alias("n_first"),
            count_if(is_revised).alias("n_revisions"),
            avg(when(is_revised, F.abs(value - previous["value"]))).alias(
                "mean_abs_change"
            ),
        )
    )


def build_version_history(
    readings: DataFrame, hot_key_rows: int = skew.HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Return one row per key and load, with the previous version as a ``before`` struct (or null).

    Regular keys use a window, which sorts each key's versions in one task. To avoid skew, versions
    of hot keys are numbered by a distributed range sort and self-joined on the previous row number.
    """
    hot_keys = skew.find_hot_keys(readings, DEMAND_KEY, hot_key_rows)
    if hot_keys is None:
        return _lag_versions_by_window(readings)
    hot_keys = broadcast(hot_keys.select(DEMAND_KEY))
    regular_versions = _lag_versions_by_window(
        readings.join(hot_keys, DEMAND_KEY, "left_anti")
    )
    return regular_versions.unionByName(
        _lag_versions_by_range_sort(readings.join(hot_keys, DEMAND_KEY, "left_semi"))
    )


def find_backfill_ranges(
    readings: DataFrame, window_days: int = REVISION_WINDOW_DAYS
) -> DataFrame:
    """Find the date range to backfill per series, where daily loads missed a value or revision."""
    latest_in_window = col("timely")
    latest = col("latest")
    return (
        readings.groupBy(*DEMAND_KEY)
        .agg(
            latest_reading(is_within_revision_window(window_days)).alias("timely"),
            latest_reading().alias("latest"),
        )
        .filter(
            latest_in_window.isNull()
            | ~latest_in_window["value"].eqNullSafe(latest["value"])
        )
        .groupBy("respondent")
        .agg(
            count_if(latest_in_window.isNull()).alias("n_missing"),
            count("timely").alias("n_stale"),
            F.min("period").alias("start_date"),
            F.max("period").alias("end_date"),
        )
    )


def _deduplicate_versions(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*DEMAND_KEY, "ingested_at").agg(
        F.max("value").alias("value")
    )


def _lag_versions_by_window(readings: DataFrame) -> DataFrame:
    window = Window.partitionBy(*DEMAND_KEY).orderBy("ingested_at")
    versions = _deduplicate_versions(readings.repartition(*DEMAND_KEY))
    return versions.withColumn("before", lag(struct("value")).over(window))


def _lag_versions_by_range_sort(readings: DataFrame) -> DataFrame:
    numbered = with_global_row_number(
        _deduplicate_versions(readings), *DEMAND_KEY, "ingested_at"
    )
    previous_versions = numbered.selectExpr(
        *DEMAND_KEY, "position + 1 AS position", "struct(value) AS before"
    )
    return numbered.join(previous_versions, [*DEMAND_KEY, "position"], "left").drop(
        "position"
    )
