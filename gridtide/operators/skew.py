"""Skew-aware joins for data in which a few keys hold a large share of one side's rows.

Adaptive query execution splits a skewed join only if both sides come straight from a shuffle, and
it detects skew by input bytes. It cannot help a join against a freshly aggregated panel, or one
that fans each small request out to many rows. These joins first detect hot keys and handle them
separately. Without hot keys they fall back to regular joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gridtide.session import materialize

# Caps the size of every broadcast in this module. Any key beyond the cap is handled as a regular
# key, and holds less than a ten-thousandth of the rows.
MAX_HOT_KEYS = 10_000

HOT_KEY_ROW_THRESHOLD = 250_000
HOT_KEY_REQUEST_THRESHOLD = 2_000

# Expected sample size for a key at the threshold, which estimates its row count within about 10%.
SAMPLES_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, keys: list[str], threshold: int) -> DataFrame | None:
    """Return the top keys whose estimated ``count`` exceeds ``threshold``, or None if none do.

    Counts are estimated from a sample to avoid shuffling the full table. They only determine the
    execution strategy for a key's rows; every row is processed either way.
    """
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    counts = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("count"))
    )
    hot_keys = counts.filter(col("count") > threshold).orderBy(desc("count"), *keys)
    hot_keys = materialize(hot_keys.limit(MAX_HOT_KEYS))
    return None if hot_keys.isEmpty() else hot_keys


def deduplicate_hot_keys(
    df: DataFrame,
    keys: list[str],
    version: list[str],
    threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Keep only the highest-``version`` row of each hot key; other keys keep all their rows.

    The result can then be shuffled by key without pre-aggregation.
    """
    hot_keys = find_hot_keys(df, keys, threshold)
    if hot_keys is None:
        return df
    hot_keys = broadcast(hot_keys.select(keys))
    value_cols = [name for name in df.columns if name not in (*keys, *version)]
    deduplicated = (
        df.join(hot_keys, keys, "left_semi")
        .groupBy(keys)
        .agg(F.max(struct(*version, *value_cols)).alias("winner"))
        .select(*keys, "winner.*")
    )
    return (
        df.join(hot_keys, keys, "left_anti")
        .unionByName(deduplicated)
        .select(df.columns)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with at most one row per key (inner, left, semi or anti).

    Rows with hot keys avoid the shuffle through a broadcast join with their few lookup rows.
    """
    hot_keys = find_hot_keys(df, keys, threshold)
    if hot_keys is None:
        return df.join(lookup, keys, how)
    hot_keys = broadcast(hot_keys.select(keys))
    hot_lookup = broadcast(lookup.join(hot_keys, keys, "left_semi"))
    return (
        df.join(hot_keys, keys, "left_anti")
        .join(lookup, keys, how)
        .unionByName(df.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, how))
    )


def fan_out_join(
    requests: DataFrame,
    results: DataFrame,
    key: str,
    threshold: int = HOT_KEY_REQUEST_THRESHOLD,
) -> DataFrame:
    """Inner join each request, identified by ``request_id``, to all result rows for its key.

    Requests for a hot key are salted into groups of about ``threshold``, and the key's result rows
    are replicated once per salt value.
    """
    hot_keys = find_hot_keys(requests, [key], threshold)
    if hot_keys is None:
        return requests.join(results, key)
    group_counts = broadcast(
        hot_keys.select(key, ceil(col("count") / threshold).alias("n_groups"))
    )
    n_groups = coalesce("n_groups", lit(1))
    salted = requests.join(group_counts, key, "left").withColumn(
        "salt", pmod(xxhash64("request_id"), n_groups)
    )
    replicated = results.join(group_counts, key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_groups - 1))
    )
    # An explicit partition count stops AQE from coalescing partitions that are small pre-join.
    n_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = replicated.drop("n_groups").repartition(n_partitions, key, "salt")
    return (
        salted.drop("n_groups")
        .join(replicated.hint("merge"), [key, "salt"])
        .drop("salt")
    )
