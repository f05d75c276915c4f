"""Plan feed requests. A separate fetcher executes them and lands the responses."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, least, lit, when

from gridtide import schemas
from gridtide.functions.dates import add_days
from gridtide.operators.revisions import REVISION_WINDOW_DAYS
from gridtide.sources.weather_feed import ARCHIVE, FORECAST, FORECAST_DAYS

# Start date of the initial backfill for a newly tracked series.
HISTORY_START = dt.date(2019, 1, 1)


def build_fetch_plan(
    registry: DataFrame,
    demand_readings: DataFrame,
    weather_readings: DataFrame,
    today: dt.date,
    window_days: int = REVISION_WINDOW_DAYS,
    history_start: dt.date = HISTORY_START,
) -> DataFrame:
    """Build the demand, observed weather and weather forecast requests for each tracked series.

    Each row holds the request parameters, a date range and the ``reason`` for that range: ``window``
    for the regular revision window, ``catch_up`` if the readings end before that window, ``history``
    for a full backfill of a series with no readings, or ``week_ahead`` for a forecast. Demand
    requests skip series without a time zone, and weather requests skip those without coordinates.
    """
    reading_types = lit(f"{schemas.DEMAND_TYPE},{schemas.OPERATOR_FORECAST_TYPE}")
    demand = (
        registry.select("ba_code", col("feed_timezone").alias("timezone"))
        .dropna()
        .join(_last_dates(demand_readings, "respondent", "period"), "ba_code", "left")
        .withColumns(
            {
                "feed": lit("demand"),
                "types": reading_types,
                "end_date": lit(add_days(today, -1)),
            }
        )
    )
    locations = (
        registry.selectExpr(
            "ba_code", "weather_iana_tz AS timezone", "weather_lat", "weather_lon"
        )
        .dropna(subset=["weather_lat", "weather_lon"])
        .withColumn("feed", lit("weather"))
    )
    weather = locations.join(
        _last_dates(weather_readings, "ba_code", "date"), "ba_code", "left"
    )
    weather = weather.withColumns({"endpoint": lit(ARCHIVE), "end_date": lit(today)})
    forecast_params = {
        "endpoint": FORECAST,
        "start_date": today,
        "end_date": add_days(today, FORECAST_DAYS - 1),
        "reason": "week_ahead",
    }
    forecasts = locations.withColumns(
        {name: lit(value) for name, value in forecast_params.items()}
    )
    window_start = date_sub("end_date", window_days)
    first_missing_date = date_add("last_date", 1)
    reason = (
        when(first_missing_date.isNull(), "history")
        .when(first_missing_date < window_start, "catch_up")
        .otherwise("window")
    )
    start_date = least(window_start, coalesce(first_missing_date, lit(history_start)))
    return (
        demand.unionByName(weather, allowMissingColumns=True)
        .withColumns({"start_date": start_date, "reason": reason})
        .unionByName(forecasts, allowMissingColumns=True)
        .select(
            *(
                "feed",
                "endpoint",
                "ba_code",
                "timezone",
                "types",
                "weather_lat",
                "weather_lon",
            ),
            *("start_date", "end_date", "reason"),
        )
    )


def _last_dates(readings: DataFrame, series_col: str, date_col: str) -> DataFrame:
    return readings.groupBy(col(series_col).alias("ba_code")).agg(
        F.max(date_col).alias("last_date")
    )
