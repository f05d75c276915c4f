"""Backtests for two sources of optimistic validation: data leakage and training-serving skew."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridtide.functions.dates import add_days
from gridtide.models import training
from gridtide.models.boosting import BoostingSettings
from gridtide.models.demand_model import DemandModel
from gridtide.operators import splits
from gridtide.operators.features import with_context_features
from gridtide.operators.next_day import LOOKBACK_DAYS, forward_fill_temperatures
from gridtide.operators.periods import between, get_date_bounds, get_max_date
from gridtide.schemas import PANEL_KEY
from gridtide.session import materialize, materialize_sized


def walk_forward(
    extract: DataFrame,
    settings: BoostingSettings,
    n_folds: int = 3,
    fold_days: int = splits.VALID_DAYS,
) -> DataFrame:
    """Score the extract's last ``n_folds`` periods, each with a model trained only on prior dates.

    Folds share one materialized dataset and are fitted sequentially so only one is cached at a time.
    """
    max_date = get_max_date(extract)
    labelled = materialize_sized(splits.filter_labelled_rows(extract))

    def score_fold(fold: int, end: dt.date) -> DataFrame:
        history = between(labelled, None, add_days(end, -fold_days))
        model = training.fit_materialized(history, settings)
        return model.predict(
            between(labelled, add_days(end, 1 - fold_days), end)
        ).withColumns(
            {"fold": lit(fold), "n_history_rows": lit(history.count()).cast("bigint")}
        )

    folds = [
        score_fold(fold, add_days(max_date, (fold - n_folds) * fold_days))
        for fold in range(1, n_folds + 1)
    ]
    return reduce(DataFrame.unionByName, folds)


def serving_skew(
    model: DemandModel,
    features: DataFrame,
    fact: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Score each row with both the observed and the forward-filled (serving-time) temperature."""
    features = materialize(features)
    start, end = get_date_bounds(features)
    filled_temps = forward_fill_temperatures(
        between(fact, add_days(start, -lookback_days), end), lookback_days
    )
    serving_rows = (
        model.predict(features, "predicted_observed")
        .join(filled_temps, PANEL_KEY, "left")
        .withColumnRenamed("temp_mean_c", "observed_temp_c")
        .withColumn("temp_mean_c", col("carried_temp_c"))
    )
    return model.predict(
        with_context_features(serving_rows), "predicted_carried"
    ).select(
        *PANEL_KEY,
        "demand_mwh",
        col("observed_temp_c").alias("temp_mean_c"),
        "carried_temp_c",
        "predicted_observed",
        "predicted_carried",
    )
