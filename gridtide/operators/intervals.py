"""Prediction intervals based on each series' recent errors (split conformal prediction)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    size,
    sort_array,
    try_element_at,
    unix_date,
)

from gridtide.functions.errors import abs_error, clip_at_zero
from gridtide.operators.accuracy import PREDICTED, RECENT_DAYS
from gridtide.operators.periods import filter_to_date_bounds
from gridtide.schemas import PANEL_KEY

COVERAGE_PERCENT = 90


def prediction_intervals(
    predictions: DataFrame,
    panel: DataFrame,
    coverage_percent: int = COVERAGE_PERCENT,
    n_days: int = RECENT_DAYS,
) -> DataFrame:
    """Compute a prediction interval per series and day, and flag whether it covers the actual.

    Duplicate predictions resolve to the maximum. Given ``n`` absolute errors in the preceding
    ``n_days``, the half-width is the error at rank ``ceil(coverage_percent * (n + 1) / 100)``.
    The interval is null if there are too few errors for that rank. Both bounds are clipped at zero.
    """
    predicted = col(PREDICTED)
    half_width = col("half_width")
    n_errors = col("n_errors")
    valid_predictions = predictions.filter(predicted.isNotNull())
    actuals = filter_to_date_bounds(panel, valid_predictions).select(
        *PANEL_KEY, col("demand_mwh").alias("actual_demand_mwh")
    )
    calibration_window = (
        Window.partitionBy("ba_code")
        .orderBy(unix_date("date"))
        .rangeBetween(-n_days, -1)
    )
    rank = expr(f"CAST(({coverage_percent} * (n_errors + 1) + 99) div 100 AS int)")
    return (
        valid_predictions.groupBy(*PANEL_KEY)
        .agg(F.max(predicted).alias(PREDICTED))
        .join(actuals, PANEL_KEY, "left")
        .withColumn("error", abs_error(col("actual_demand_mwh"), predicted))
        .withColumn(
            "errors", sort_array(collect_list("error").over(calibration_window))
        )
        .withColumn("n_errors", size("errors").cast("bigint"))
        .withColumn("half_width", try_element_at("errors", rank))
        .select(
            *(*PANEL_KEY, predicted, "actual_demand_mwh", n_errors, half_width),
            clip_at_zero(predicted - half_width).alias("lower_mwh"),
            clip_at_zero(predicted + half_width).alias("upper_mwh"),
            (col("error") <= half_width).alias("covered"),
        )
    )
