"""Build the daily panel and the demand fact table from the reading logs."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from gridtide import schemas
from gridtide.functions.dates import timestamp_literal
from gridtide.operators.dimensions import with_calendar
from gridtide.operators.revisions import current_weather, latest_reading
from gridtide.schemas import PANEL_KEY, TEMPERATURES

# Maps each panel measure column to its demand reading type.
MEASURES = {
    "demand_mwh": schemas.DEMAND_TYPE,
    "demand_forecast_mwh": schemas.OPERATOR_FORECAST_TYPE,
}


def filter_by_ingestion_time(
    readings: DataFrame,
    since: dt.datetime | None = None,
    before: dt.datetime | None = None,
) -> DataFrame:
    """Return the readings ingested in ``[since, before)``. Either bound is optional."""
    if since is not None:
        readings = readings.filter(col("ingested_at") >= timestamp_literal(since))
    if before is not None:
        readings = readings.filter(col("ingested_at") < timestamp_literal(before))
    return readings


def versioned_panel(readings: DataFrame) -> DataFrame:
    """Return each measure's latest ``(ingested_at, value)`` per series and day, or null if absent.

    Deduplication and pivoting share one aggregation, and so one shuffle. The series code comes first
    in the grouping key: a log file holds few dates and many series, so it decides most comparisons.
    """
    group_keys = col("respondent").alias("ba_code"), col("period").alias("date")
    return readings.groupBy(*group_keys).agg(
        *(
            latest_reading(col("type") == code).alias(name)
            for name, code in MEASURES.items()
        )
    )


def demand_panel(readings: DataFrame) -> DataFrame:
    """Return the current demand and operator forecast for each series and day with any reading."""
    value_cols = [col(f"{name}.value").alias(name) for name in MEASURES]
    return versioned_panel(readings).select(*PANEL_KEY, *value_cols)


def pivot_measures(current_readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot already deduplicated readings like ``demand_panel``, but without a sort.

    ``extra_aggs`` are additional aggregate expressions evaluated per series and day.
    """
    group_keys = col("period").alias("date"), col("respondent").alias("ba_code")
    type_col, value = col("type"), col("value")
    measures = (
        F.max(when(type_col == code, value)).alias(name)
        for name, code in MEASURES.items()
    )
    return current_readings.groupBy(*group_keys).agg(*measures, *extra_aggs)


def measured_demand(readings: DataFrame) -> DataFrame:
    """Return panel rows with non-null demand. Other reading types are filtered out at the scan."""
    panel = demand_panel(readings.filter(col("type") == schemas.DEMAND_TYPE))
    return panel.select(*PANEL_KEY, "demand_mwh").filter(col("demand_mwh").isNotNull())


def weather_panel(readings: DataFrame) -> DataFrame:
    """Return the current temperatures per series and day."""
    return current_weather(readings).drop("ingested_at")


def demand_fact(
    demand_readings: DataFrame,
    weather_readings: DataFrame,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Join weather and calendar attributes to the demand panel. Weather-only days are excluded.

    Both panels are already partitioned by the join key after aggregation, so the join adds no shuffle.
    """
    return _with_context(
        demand_panel(demand_readings), current_weather(weather_readings), calendar
    )


def fact_from_current(
    demand: DataFrame, weather: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Build the demand fact table from merged tables, which hold only the current reading per key.

    Both inputs share one shuffle, which leaves the result range-partitioned by date, ready to write.
    """
    temperatures = weather.dropna(subset=PANEL_KEY).select(
        col("date").alias("period"), col("ba_code").alias("respondent"), *TEMPERATURES
    )
    readings = (
        demand.withColumn("in_panel", lit(True))
        .unionByName(temperatures, allowMissingColumns=True)
        .repartitionByRange("period", "respondent")
    )
    extra_aggs = (F.max(name).alias(name) for name in (*TEMPERATURES, "in_panel"))
    panel = pivot_measures(readings, *extra_aggs).filter("in_panel").drop("in_panel")
    return with_calendar(panel, calendar)


def apply_revision(new_version: Column, stored_value: Column) -> Column:
    """Return the new version's value, even if null, or the stored value if there is no new version."""
    return when(new_version.isNotNull(), new_version["value"]).otherwise(stored_value)


def fact_changes(
    fact: DataFrame,
    demand_readings: DataFrame,
    weather_readings: DataFrame,
    since: dt.datetime,
) -> DataFrame:
    """Return the rows to upsert into a fact table built from readings ingested before ``since``.

    Demand is read incrementally. Older weather is reread because it may have arrived before a day's
    first demand reading.
    """
    value_cols = [*MEASURES, *TEMPERATURES]
    stored = col("stored")
    new_demand = versioned_panel(
        filter_by_ingestion_time(demand_readings, since)
    ).withColumn("is_new", lit(True))
    new_weather_keys = (
        filter_by_ingestion_time(weather_readings, since).select(*PANEL_KEY).distinct()
    )
    return (
        new_demand.join(new_weather_keys, PANEL_KEY, "full")
        .join(
            fact.select(*PANEL_KEY, struct(*value_cols).alias("stored")),
            PANEL_KEY,
            "left",
        )
        .filter(stored.isNotNull() | col("is_new"))
        .withColumns(
            {name: apply_revision(col(name), stored[name]) for name in MEASURES}
        )
        .join(weather_panel(weather_readings), PANEL_KEY, "left")
        .filter(~stored.eqNullSafe(struct(*value_cols)))
        .withColumn("action", when(stored.isNull(), "inserted").otherwise("updated"))
        .select(*PANEL_KEY, *value_cols, "action")
    )


def _with_context(
    panel: DataFrame, weather: DataFrame, calendar: DataFrame | None
) -> DataFrame:
    temperatures = weather.select(*PANEL_KEY, *TEMPERATURES)
    return with_calendar(panel.join(temperatures, PANEL_KEY, "left"), calendar)
