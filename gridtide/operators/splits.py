"""Training, validation and backtest datasets."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, when

from gridtide import schemas
from gridtide.functions.dates import date_literal, add_days
from gridtide.operators import features
from gridtide.operators.next_day import LOOKBACK_DAYS
from gridtide.operators.ordering import with_global_row_number
from gridtide.operators.periods import between, get_max_date

TRAINING_DAYS = 730
VALID_DAYS = 28
BACKTEST_DAYS = 90

TRAIN = "train"
VALID = "valid"


def resolve_training_range(
    today: dt.date, start: dt.date | None = None, end: dt.date | None = None
) -> tuple[dt.date, dt.date]:
    """Return the training range; ``end`` defaults to today and ``start`` to two years before it."""
    end = end or today
    return start or add_days(end, -TRAINING_DAYS), end


def training_extract(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Select the fact table columns needed for training over an inclusive date range."""
    return between(fact, start, end).select(*schemas.FEATURE_SOURCE)


def filter_labelled_rows(extract: DataFrame) -> DataFrame:
    """Build features and drop rows with a null label or feature, such as a series' first rows."""
    features_df = features.build_features(extract)
    return features_df.filter(
        features.all_not_null(["demand_mwh", *features.feature_names(features_df)])
    )


def split_train_validation(
    extract: DataFrame, valid_days: int = VALID_DAYS
) -> DataFrame:
    """Return labelled rows with a ``split`` column that holds out the whole extract's last days."""
    cutoff = date_literal(add_days(get_max_date(extract), -valid_days))
    split = when(col("date") <= cutoff, TRAIN).otherwise(VALID)
    return filter_labelled_rows(extract).withColumn("split", split)


def get_backtest_range(
    fact: DataFrame, n_days: int = BACKTEST_DAYS
) -> tuple[dt.date | None, dt.date | None]:
    """Return the inclusive bounds of the ``n_days`` ending on the fact table's latest date."""
    end = get_max_date(fact)
    return add_days(end, 1 - n_days), end


def build_backtest_features(
    fact: DataFrame, start: dt.date | None, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build feature rows from ``start`` onwards in one pass over a bounded history.

    Each row uses its day's observed temperature, which is not available during live scoring.
    """
    history = between(fact, add_days(start, -lookback_days))
    return between(features.build_features(history), start)


def build_category_codes(split_df: DataFrame) -> DataFrame:
    """Encode each feature's training categories from 0; validation-only ones get a null code."""
    categorical_cols = [
        name for name in features.CATEGORICAL_FEATURES if name in split_df.columns
    ]
    counts = (
        split_df.unpivot("split", categorical_cols, "feature", "category")
        .groupBy("feature", "category")
        .agg(
            count_if(col("split") == TRAIN).alias("n_train_rows"),
            count_if(col("split") == VALID).alias("n_valid_rows"),
        )
    )
    is_unseen = col("n_train_rows") == 0
    numbered = with_global_row_number(counts, "feature", is_unseen, "category")
    offsets = numbered.groupBy("feature").agg(F.min("position").alias("start"))
    code = when(~is_unseen, col("position") - col("start")).cast("int")
    return numbered.join(broadcast(offsets), "feature").select(
        "feature", "category", code.alias("code"), "n_train_rows", "n_valid_rows"
    )
