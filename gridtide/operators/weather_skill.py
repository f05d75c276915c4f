"""Weather forecast skill against a persistence baseline (last observation carried forward)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, last

from gridtide.operators.periods import filter_to_date_bounds
from gridtide.operators.skew import lookup_join
from gridtide.schemas import PANEL_KEY
from gridtide.session import materialize


def compute_forecast_skill(forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the temperature MAE of the forecasts and the persistence baseline by lead time."""
    has_temperature = col("temp_mean_c").isNotNull()
    join_keys = [*PANEL_KEY, "lead_days"]
    forecasts = materialize(
        forecasts.filter(has_temperature).select(*join_keys, "temp_mean_c")
    )
    observed = weather.filter(has_temperature).select(
        *PANEL_KEY, col("temp_mean_c").alias("observed")
    )
    baseline_with_actuals = (
        _join_last_observation(forecasts.select(*join_keys).distinct(), observed)
        .filter(col("carried").isNotNull())
        .join(filter_to_date_bounds(observed, forecasts), PANEL_KEY)
    )
    return (
        lookup_join(forecasts, baseline_with_actuals, join_keys)
        .groupBy("lead_days")
        .agg(
            count("*").alias("n"),
            avg(F.abs(col("temp_mean_c") - col("observed"))).alias("forecast_mae"),
            avg(F.abs(col("carried") - col("observed"))).alias("carried_mae"),
        )
    )


def _join_last_observation(forecast_keys: DataFrame, observed: DataFrame) -> DataFrame:
    """As-of join each forecast key to the last observation before the forecast's fetch date.

    Both inputs are unioned and sorted by day per series, with forecast keys first on ties.
    """
    as_of_window = (
        Window.partitionBy("ba_code")
        .orderBy("day", col("observed").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        forecast_keys.withColumn("day", date_sub("date", col("lead_days")))
        .unionByName(
            observed.withColumnRenamed("date", "day"), allowMissingColumns=True
        )
        .withColumn("carried", last("observed", ignorenulls=True).over(as_of_window))
        .filter(col("observed").isNull())
        .select(*forecast_keys.columns, "carried")
    )
