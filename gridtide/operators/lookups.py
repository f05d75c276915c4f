"""Batch lookups for a table of single-series requests."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, explode, lit, when

from gridtide.functions.dates import add_days
from gridtide.operators import accuracy
from gridtide.operators.accuracy import PREDICTED
from gridtide.operators.next_day import last_rows, with_recency
from gridtide.operators.skew import fan_out_join
from gridtide.schemas import PANEL_KEY

HISTORY_ROUTE = "history"
FORECAST_ROUTE = "forecast"
ACCURACY_ROUTE = "accuracy"

# Default number of history rows returned when a request does not specify a limit.
HISTORY_ROWS = 90


def filter_by_route(requests: DataFrame, *routes: str) -> DataFrame:
    """Return the requests that match any of the given routes."""
    return requests.filter(col("route").isin(*routes))


def filter_requested_series(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter ``df`` to the requested series. Repeated requests do not duplicate rows."""
    requested_codes = requests.select("ba_code").distinct()
    return df.join(requested_codes, "ba_code", "left_semi").select(df.columns)


def look_up_history(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the latest ``n_days`` panel rows for each request's series."""
    requests = requests.select(
        "request_id", "ba_code", coalesce("n_days", lit(HISTORY_ROWS)).alias("n_days")
    ).filter(col("n_days") > 0)
    row_limits = requests.groupBy("ba_code").agg(F.max("n_days").alias("longest"))
    recent_history = (
        with_recency(panel.select(*PANEL_KEY, "demand_mwh").join(row_limits, "ba_code"))
        .filter(col("recency") <= col("longest"))
        .drop("longest")
    )
    return (
        fan_out_join(requests, recent_history, "ba_code")
        .filter(col("recency") <= col("n_days"))
        .select("request_id", "ba_code", "date", "demand_mwh")
    )


def look_up_accuracy(requests: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return the scored predictions and their actuals for each request's series."""
    return fan_out_join(
        requests.select("request_id", "ba_code"), scored_df, "ba_code"
    ).select("request_id", "ba_code", "date", PREDICTED, "actual_demand_mwh")


def forecast_timeline(
    panel: DataFrame, predictions: DataFrame, today: dt.date, n_rows: int = HISTORY_ROWS
) -> DataFrame:
    """Build chart points per series: recent demand, past predictions and the next-day forecast.

    Duplicate predictions for a day resolve to the maximum.
    """
    daily_predictions = predictions.groupBy(*PANEL_KEY).agg(
        F.max(PREDICTED).alias(PREDICTED)
    )
    forecast_flags = when(col("recency") == 1, lit([False, True])).otherwise(
        lit([False])
    )
    is_forecast = col("is_forecast")
    predicted = col(PREDICTED)
    is_recent = col("date") >= add_days(today, -accuracy.RECENT_DAYS)
    return (
        last_rows(panel.select(*PANEL_KEY, "demand_mwh"), n_rows)
        .withColumn("is_forecast", explode(forecast_flags))
        .withColumn("date", date_add("date", is_forecast.cast("int")))
        .join(daily_predictions, PANEL_KEY, "left")
        .filter(~is_forecast | predicted.isNotNull())
        .select(
            *PANEL_KEY,
            when(is_forecast, predicted).otherwise(col("demand_mwh")).alias("value"),
            "is_forecast",
            when(~is_forecast & is_recent, predicted).alias("past_prediction"),
        )
    )
