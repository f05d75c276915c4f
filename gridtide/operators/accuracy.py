"""Accuracy marts and forecast comparison metrics, computed from predictions and actuals.

Dashboards use ``pct_error``, which excludes non-positive actuals. Model comparisons use
``floored_pct_error``, which includes every pair. Repeated predictions are not deduplicated.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, when, zeroifnull

from gridtide import schemas
from gridtide.functions import errors
from gridtide.functions.dates import date_literal, add_days
from gridtide.operators.periods import between, get_date_bounds, filter_to_date_bounds
from gridtide.operators.revisions import first_reading, latest_reading
from gridtide.operators.skew import lookup_join
from gridtide.schemas import PANEL_KEY

PREDICTED = "predicted_demand_mwh"
OPERATOR_FORECAST = "demand_forecast_mwh"

# Lookback window for the accuracy dashboards.
RECENT_DAYS = 90

# Inclusive lower bounds on mean temperature, in degrees Celsius, for mild and hot days.
MILD_FROM_C = 10
HOT_FROM_C = 25


def filter_recent(
    predictions_df: DataFrame, today: dt.date, n_days: int = RECENT_DAYS
) -> DataFrame:
    """Filter to predictions dated on or after ``today`` minus ``n_days``, for the dashboards."""
    return between(predictions_df, add_days(today, -n_days))


def join_actuals(predictions_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Join predictions to the panel on series and date, dropping unmatched predictions."""
    return lookup_join(
        predictions_df, filter_to_date_bounds(panel_df, predictions_df), PANEL_KEY
    )


def row_errors(df: DataFrame) -> DataFrame:
    """Compute per-row prediction errors against ``demand_mwh``, keeping rows with nulls."""
    actual = col("demand_mwh")
    predicted = col(PREDICTED)
    return df.select(
        *PANEL_KEY,
        PREDICTED,
        actual.alias("actual_demand_mwh"),
        errors.abs_error(actual, predicted).alias("abs_error"),
        errors.pct_error(actual, predicted).alias("pct_error"),
    )


def prediction_errors(predictions_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Compute errors for every logged prediction with a matching panel row."""
    return row_errors(
        join_actuals(predictions_df, panel_df.select(*PANEL_KEY, "demand_mwh"))
    )


def daily_accuracy(scored: DataFrame) -> DataFrame:
    """Aggregate the output of ``row_errors`` by date across all series."""
    return scored.groupBy("date").agg(
        count("*").alias("n_predictions"),
        avg("abs_error").alias("mae"),
        avg("pct_error").alias("mape"),
        sqrt(avg(col("abs_error") * col("abs_error"))).alias("rmse"),
    )


def series_accuracy(scored: DataFrame) -> DataFrame:
    """Aggregate the output of ``row_errors`` by series, excluding rows with a null error."""
    return (
        scored.filter(col("abs_error").isNotNull())
        .groupBy("ba_code")
        .agg(
            count("*").alias("n"),
            avg("abs_error").alias("mae"),
            avg("pct_error").alias("mape"),
        )
    )


def series_scores(
    df: DataFrame, prediction_col: str = PREDICTED, by: Sequence[str] = ()
) -> DataFrame:
    """Compute MAPE and RMSE per series over rows with both an actual and a prediction."""
    actual = col("demand_mwh")
    forecast = col(prediction_col)
    return (
        df.filter(actual.isNotNull() & forecast.isNotNull())
        .groupBy(*by, "ba_code")
        .agg(
            count("*").alias("n"),
            errors.mape(actual, forecast).alias("mape"),
            errors.rmse(actual, forecast).alias("rmse"),
        )
    )


def overall_scores(
    df: DataFrame, prediction_col: str = PREDICTED, by: Sequence[str] = ()
) -> DataFrame:
    """Compute pooled MAPE and RMSE, plus the unweighted mean of per-series MAPE."""
    n = col("n")
    return (
        series_scores(df, prediction_col, by)
        .groupBy(*by)
        .agg(
            (F.sum(col("mape") * n) / F.sum(n)).alias("mape"),
            avg("mape").alias("mape_per_ba_mean"),
            sqrt(F.sum(col("rmse") * col("rmse") * n) / F.sum(n)).alias("rmse"),
            zeroifnull(F.sum(n)).alias("n"),
            count("*").alias("n_ba"),
        )
    )


def operator_scores(panel_df: DataFrame) -> DataFrame:
    """Return one row of metrics for operator forecasts; ``n`` is 0 if the panel has none."""
    actual = col("demand_mwh")
    has_forecast = OPERATOR_FORECAST in panel_df.columns
    forecast = col(OPERATOR_FORECAST) if has_forecast else lit(None).cast("double")
    return panel_df.agg(
        errors.mape(actual, forecast).alias("mape"),
        errors.rmse(actual, forecast).alias("rmse"),
        count(forecast - actual).alias("n"),
    )


def model_vs_operator(predictions_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Compare model and operator MAPE per series on dates that have both forecasts.

    Duplicate predictions from reruns are averaged first.
    """
    actual = col("demand_mwh")
    return (
        predictions_df.groupBy(*PANEL_KEY)
        .agg(avg(PREDICTED).alias(PREDICTED))
        .join(filter_to_date_bounds(panel_df, predictions_df), PANEL_KEY)
        .dropna(subset=["demand_mwh", OPERATOR_FORECAST, PREDICTED])
        .groupBy("ba_code")
        .agg(
            count("*").alias("n_days"),
            errors.mape(actual, col(PREDICTED)).alias("model_mape"),
            errors.mape(actual, col(OPERATOR_FORECAST)).alias("operator_mape"),
        )
        .withColumn("beats_operator", col("model_mape") < col("operator_mape"))
    )


def accuracy_by_conditions(predictions_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Aggregate relative errors by day type and weather. Positive ``bias`` means overprediction."""
    actual = col("demand_mwh")
    predicted = col(PREDICTED)
    temperature = col("temp_mean_c")
    day_type = (
        when(col("is_holiday") == 1, "holiday")
        .when(col("is_weekend") == 1, "weekend")
        .when(col("is_weekend") == 0, "workday")
        .otherwise("unknown")
    )
    weather = (
        when(temperature >= HOT_FROM_C, "hot")
        .when(temperature >= MILD_FROM_C, "mild")
        .when(temperature < MILD_FROM_C, "cold")
        .otherwise("unknown")
    )
    return (
        join_actuals(
            predictions_df.filter(predicted.isNotNull()), fact_df.filter(actual > 0)
        )
        .groupBy(day_type.alias("day_type"), weather.alias("weather"))
        .agg(
            count("*").alias("n"),
            avg(errors.pct_error(actual, predicted)).alias("mape"),
            avg((predicted - actual) / actual).alias("bias"),
            avg(errors.pct_error(actual, col(OPERATOR_FORECAST))).alias(
                "operator_mape"
            ),
        )
    )


def restatement(predictions_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Compute daily MAPE against both the first published demand and its latest revision."""
    actuals_df = (
        readings_df.filter(col("type") == schemas.DEMAND_TYPE)
        .groupBy(col("respondent").alias("ba_code"), col("period").alias("date"))
        .agg(first_reading().alias("first"), latest_reading()["value"].alias("current"))
    )
    first = col("first")
    current = col("current")
    predicted = col(PREDICTED)
    return (
        join_actuals(predictions_df, actuals_df)
        .groupBy("date")
        .agg(
            count("*").alias("n_predictions"),
            count_if(~first.eqNullSafe(current)).alias("n_revised"),
            avg(errors.pct_error(first, predicted)).alias("first_mape"),
            avg(errors.pct_error(current, predicted)).alias("current_mape"),
        )
    )


def coverage(predictions_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Report daily prediction coverage since the first logged date.

    Counts series that are matched, missing a prediction or awaiting actuals, plus duplicate rows.
    """
    first_logged_date, _ = get_date_bounds(predictions_df)
    prediction_counts_df = predictions_df.groupBy(*PANEL_KEY).agg(
        count("*").alias("n_logged")
    )
    actuals_df = panel_df.filter(col("date") >= date_literal(first_logged_date)).select(
        *PANEL_KEY, lit(True).alias("in_panel")
    )
    has_prediction = col("n_logged").isNotNull()
    has_actual = col("in_panel").isNotNull()
    return (
        prediction_counts_df.join(actuals_df, PANEL_KEY, "full")
        .groupBy("date")
        .agg(
            count_if(has_prediction & has_actual).alias("n_matched"),
            count_if(~has_prediction).alias("n_unpredicted"),
            count_if(~has_actual).alias("n_awaiting"),
            zeroifnull(F.sum(col("n_logged") - 1)).alias("n_surplus"),
        )
    )
