"""Model features for a day that is not in the panel yet.

The demand features only need each series' ``tail``: an array of its latest demand values, newest
first, with nulls preserved. This reduces the history to one small row per series.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    desc,
    last,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from gridtide.functions.dates import date_literal, add_days
from gridtide.functions.temperature import last_known_temperature
from gridtide.operators import features
from gridtide.operators.dimensions import derive_calendar
from gridtide.operators.periods import between, get_max_date
from gridtide.schemas import PANEL_KEY

# Days of history read for scoring: enough for the longest lag even if half the days are missing.
LOOKBACK_DAYS = 60

DEFAULT_SERIES_KEY = ("ba_code",)


def with_recency(
    panel: DataFrame, series_key: Sequence[str] = DEFAULT_SERIES_KEY
) -> DataFrame:
    """Add ``recency``, the row number within each series by descending date (1 is the latest)."""
    window = Window.partitionBy(*series_key).orderBy(desc("date"))
    return panel.withColumn("recency", row_number().over(window))


def last_rows(
    panel: DataFrame, n_rows: int, series_key: Sequence[str] = DEFAULT_SERIES_KEY
) -> DataFrame:
    """Return the latest ``n_rows`` rows per series, with their ``recency``.

    Spark drops most other rows before the shuffle.
    """
    return with_recency(panel, series_key).filter(col("recency") <= n_rows)


def series_tails(
    panel: DataFrame,
    n_rows: int = features.MAX_LOOKBACK_ROWS,
    series_key: Sequence[str] = DEFAULT_SERIES_KEY,
) -> DataFrame:
    """Aggregate each series to ``last_date``, ``tail`` and, if available, its last temperature."""
    recent_demand = when(col("recency") <= n_rows, struct("recency", "demand_mwh"))
    aggs = [
        F.max("date").alias("last_date"),
        sort_array(collect_list(recent_demand))["demand_mwh"].alias("tail"),
    ]
    if "temp_mean_c" not in panel.columns:
        return last_rows(panel, n_rows, series_key).groupBy(*series_key).agg(*aggs)
    temperature = last_known_temperature().alias("temp_mean_c")
    return with_recency(panel, series_key).groupBy(*series_key).agg(*aggs, temperature)


def demand_features_after(tails: DataFrame, target_date: Column) -> DataFrame:
    """Compute lags and rolling statistics for ``target_date`` as the next row after each tail."""
    target_df = tails.withColumn("date", target_date)
    return features.derive_demand_features(target_df, lambda k: f"get(tail, {k - 1})")


def features_after_tails(tails: DataFrame, target_date: Column) -> DataFrame:
    """Build all features for ``target_date``, using its calendar and the forward-filled temperature."""
    return features.with_context_features(
        derive_calendar(demand_features_after(tails, target_date))
    )


def filter_recent_history(
    fact: DataFrame, today: dt.date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter to the batch scoring lookback window. Series with no rows in it are inactive."""
    return between(fact, add_days(today, -lookback_days))


def next_day_features(history: DataFrame) -> DataFrame:
    """Build features for the day after the overall latest date, even for series that ended earlier."""
    next_day = date_literal(add_days(get_max_date(history), 1))
    return features_after_tails(series_tails(history), next_day).drop(
        "tail", "last_date"
    )


def build_next_day_features_per_series(history: DataFrame) -> DataFrame:
    """Build features for the day after each series' own latest date."""
    next_day = date_add("last_date", 1)
    return features_after_tails(series_tails(history), next_day).drop(
        "tail", "last_date"
    )


def resolve_temperature(next_day_df: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Select each row's latest forecast temperature, falling back to the forward-filled value."""
    version = struct("fetched_at", "request_id", "position", "temp_mean_c")
    latest_forecasts = (
        forecasts.filter(col("temp_mean_c").isNotNull())
        .groupBy(*PANEL_KEY)
        .agg(F.max(version)["temp_mean_c"].alias("forecast_temp_c"))
    )
    origin = (
        when(col("forecast_temp_c").isNotNull(), "forecast")
        .when(col("carried_temp_c").isNotNull(), "carried")
        .otherwise("missing")
    )
    return (
        next_day_df.select(*PANEL_KEY, col("temp_mean_c").alias("carried_temp_c"))
        .join(latest_forecasts, PANEL_KEY, "left")
        .withColumn("temp_mean_c", coalesce("forecast_temp_c", "carried_temp_c"))
        .withColumn("origin", origin)
    )


def forward_fill_temperatures(
    fact: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the forward-filled temperature that live scoring would have used for each past day."""
    lookback_window = (
        Window.partitionBy("ba_code")
        .orderBy(unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    filled_temperature = last("temp_mean_c", ignorenulls=True).over(lookback_window)
    return fact.select(*PANEL_KEY, filled_temperature.alias("carried_temp_c"))
