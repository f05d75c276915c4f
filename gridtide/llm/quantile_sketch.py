"""Mergeable quantile sketches: counts in logarithmic bins (DDSketch; Masson et al., 2019).

Sketches merge by adding counts, so results are independent of partitioning, and a stored sketch can
be updated incrementally with a union. Sketch size grows with the logarithm of the value range, not
with the number of values.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.005
BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
ZERO_BIN = -(1 << 31)


def build_sketch(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Sketch non-negative values as rows of ``keys``, ``bin`` and ``count``, ignoring nulls."""
    log_bin = when(
        col(value) > 0, ceil(log(value) / math.log(BIN_GROWTH_FACTOR))
    ).otherwise(ZERO_BIN)
    return (
        df.filter(col(value).isNotNull()).groupBy(*keys, log_bin.alias("bin")).count()
    )


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probs: Mapping[str, float]
) -> DataFrame:
    """Merge sketches by ``keys`` and return each group's ``count`` and quantiles at ``probs``.

    Each estimate is within ``RELATIVE_ERROR`` of the smallest value whose cumulative fraction
    reaches the requested probability.
    """
    merged = sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
    estimate = 2 * F.pow(lit(BIN_GROWTH_FACTOR), "bin") / (BIN_GROWTH_FACTOR + 1)
    return (
        merged.withColumn("share", cdf)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            *[
                F.min(when(col("share") >= q, estimate)).alias(name)
                for name, q in probs.items()
            ],
        )
    )
