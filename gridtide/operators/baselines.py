"""Naive and seasonal naive baseline forecasts, with backtests for benchmarking models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    unix_date,
    when,
)

from gridtide.functions import errors
from gridtide.functions.dates import add_days
from gridtide.operators import accuracy
from gridtide.operators.accuracy import PREDICTED
from gridtide.operators.next_day import series_tails
from gridtide.operators.periods import between, get_max_date
from gridtide.operators.splits import VALID_DAYS

SEASON = 7


def naive_forecast(panel_df: DataFrame, horizon: int) -> DataFrame:
    """Carry each series' last demand value forward for ``horizon`` days, even if it is null."""
    return seasonal_naive_forecast(panel_df, horizon, season=1)


def seasonal_naive_forecast(
    panel_df: DataFrame, horizon: int, season: int = SEASON
) -> DataFrame:
    """Forecast by repeating each series' last ``season`` rows, or all rows if it has fewer."""
    steps = lit(list(range(1, horizon + 1))).cast("array<int>")
    return (
        series_tails(panel_df.select("date", "ba_code", "demand_mwh"), season)
        .withColumn("step", explode(steps))
        .select(
            date_add("last_date", col("step")).alias("date"),
            "ba_code",
            "step",
            _baselines(col("step"))["seasonal_naive"].alias("demand_mwh"),
        )
    )


def seasonal_lag_forecast(panel_df: DataFrame, season: int = SEASON) -> DataFrame:
    """Use demand lagged by ``season`` rows as the prediction, dropping rows where it is null."""
    lagged_demand = lag("demand_mwh", season).over(
        Window.partitionBy("ba_code").orderBy("date")
    )
    return panel_df.withColumn(PREDICTED, lagged_demand).filter(
        col(PREDICTED).isNotNull()
    )


def holdout_scores(
    panel_df: DataFrame, valid_days: int = VALID_DAYS, season: int = SEASON
) -> DataFrame:
    """Evaluate both baselines (as of the cutoff) and operator forecasts on the holdout period."""
    cutoff = add_days(get_max_date(panel_df), -valid_days)
    history_df = between(panel_df, None, cutoff).select("date", "ba_code", "demand_mwh")
    tails_df = series_tails(history_df, season)
    step = datediff("date", "last_date")
    forecasts = {
        name: when(step <= valid_days, expr) for name, expr in _baselines(step).items()
    }
    forecasts["operator"] = col(accuracy.OPERATOR_FORECAST)
    predictions_df = (
        between(panel_df, add_days(cutoff, 1))
        .join(tails_df, "ba_code", "left")
        .withColumns(forecasts)
        .unpivot(["ba_code", "demand_mwh"], list(forecasts), "method", PREDICTED)
    )
    return (
        _methods(panel_df.sparkSession, list(forecasts))
        .join(accuracy.overall_scores(predictions_df, by=["method"]), "method", "left")
        .fillna(0, ["n", "n_ba"])
        .select("method", "n", "n_ba", "mape", "mape_per_ba_mean", "rmse")
    )


def rolling_origin_scores(
    panel_df: DataFrame, horizon: int = 7, season: int = SEASON
) -> DataFrame:
    """Backtest both baselines by forecast step, using every panel row as an origin.

    One window provides each origin's recent history and future actuals, avoiding a self-join.
    """
    window = Window.partitionBy("ba_code").orderBy("day")
    lags = array(*(lag("demand_mwh", offset).over(window) for offset in range(season)))
    leads = [
        F.max("demand_mwh").over(window.rangeBetween(s, s))
        for s in range(1, horizon + 1)
    ]
    forecasts = _baselines(col("step"))
    actual = col("actual")
    predicted = col(PREDICTED)
    scores_df = (
        panel_df.withColumn("day", unix_date("date"))
        .select(
            F.slice(lags, 1, least(row_number().over(window), lit(season))).alias(
                "tail"
            ),
            array(*leads).alias("actuals"),
        )
        .select("tail", posexplode("actuals").alias("offset", "actual"))
        .withColumn("step", col("offset") + 1)
        .withColumns(forecasts)
        .unpivot(["step", "actual"], list(forecasts), "method", PREDICTED)
        .groupBy("method", "step")
        .agg(
            count(predicted - actual).alias("n"),
            avg(errors.abs_error(actual, predicted)).alias("mae"),
            errors.mape(actual, predicted).alias("mape"),
            errors.rmse(actual, predicted).alias("rmse"),
        )
    )
    return (
        _methods(panel_df.sparkSession, list(forecasts))
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .join(scores_df, ["method", "step"], "left")
        .fillna(0, ["n"])
    )


def _baselines(step: Column) -> dict[str, Column]:
    """Build both forecasts for ``step`` days ahead from the ``tail`` array column (newest first)."""
    return {
        "naive": get("tail", 0),
        "seasonal_naive": get("tail", pmod(-step, array_size("tail"))),
    }


def _methods(spark: SparkSession, names: list[str]) -> DataFrame:
    """Return one row per method, so that methods with no scored rows are still reported."""
    return spark.range(1, numPartitions=1).select(explode(lit(names)).alias("method"))
