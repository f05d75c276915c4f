"""Permutation feature importance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gridtide.models.demand_model import DemandModel
from gridtide.operators.accuracy import PREDICTED
from gridtide.operators.ordering import with_global_row_number
from gridtide.schemas import PANEL_KEY


def permutation_importance(
    model: DemandModel, df: DataFrame, seed: int = 0
) -> DataFrame:
    """Compute the increase in RMSE on labelled data when each feature is permuted.

    Rows are ordered randomly and feature values are circularly shifted by one row. This needs only
    one self-join for all features, and all variants of a row are scored in one pass.
    """
    indexed_df = with_global_row_number(df, xxhash64(lit(seed), *PANEL_KEY), *PANEL_KEY)
    next_position = (col("position") % max(indexed_df.count(), 1) + 1).alias("position")
    shifted_df = indexed_df.select(
        next_position, struct(*model.features).alias("neighbour")
    )
    feature = col("feature")
    error = col(PREDICTED) - col("demand_mwh")
    permuted_cols = {
        name: when(feature == name, col("neighbour")[name]).otherwise(col(name))
        for name in model.features
    }
    permuted_df = (
        indexed_df.join(shifted_df, "position")
        .withColumn("feature", explode(lit([None, *model.features])))
        .withColumns(permuted_cols)
    )
    rmse = sqrt(avg(error * error))
    rmse_df = (
        model.predict(permuted_df.select("feature", "demand_mwh", *model.features))
        .groupBy(feature)
        .agg(count("*").alias("n_valid_rows"), rmse.alias("shuffled_rmse"))
    )

    global_window = Window.partitionBy("n_valid_rows")
    rank_window = global_window.orderBy(desc("importance"), feature)
    base_rmse = max_by("shuffled_rmse", feature.isNull()).over(global_window)
    return (
        rmse_df.withColumn("base_rmse", base_rmse)
        .filter(feature.isNotNull())
        .select(feature, "n_valid_rows", "base_rmse", "shuffled_rmse")
        .withColumn("importance", col("shuffled_rmse") - col("base_rmse"))
        .withColumn("rank", row_number().over(rank_window))
    )
