"""Idempotent strategies for merging a batch into a target table."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, first, lead, lit, row_number, when

from gridtide.functions.dates import date_literal

# Partitions rows by key, using a partitioning that the downstream step can reuse.
PartitionFn = Callable[[DataFrame], DataFrame]


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with an example key if any key occurs more than once."""
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"Expected one row per key, found {duplicate.asDict()}")


def merge(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    partition_fn: PartitionFn | None = None,
) -> DataFrame:
    """Upsert a batch with unique keys, overwriting the columns it contains, even with nulls.

    New keys are inserted with null in the columns missing from the batch. No key is deleted, but a
    batch with the full target schema deduplicates the target keys it matches. If ``partition_fn``
    is given, it determines the partitioning of the result.
    """
    keys = list(keys)
    update_cols = [
        name for name in target.columns if name in batch.columns and name not in keys
    ]
    if len(keys) + len(update_cols) == len(target.columns):
        return upsert_by_version(target, batch, keys, [], partition_fn)

    candidates, key_window = _union_with_key_window(
        target, batch.select(*keys, *update_cols), keys, partition_fn
    )
    batch_first_window = key_window.orderBy(desc("is_new"))
    running_window = batch_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_batch = first("is_new").over(running_window)
    merged_cols = {
        name: when(in_batch, first(name).over(running_window)).otherwise(col(name))
        for name in update_cols
    }
    keep_row = ~col("is_new") | lead("is_new", default=True).over(batch_first_window)
    return (
        candidates.withColumns({**merged_cols, "stays": keep_row})
        .filter("stays")
        .select(target.columns)
    )


def classify_merge_actions(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each batch key as ``updated`` or ``inserted``, according to what ``merge`` would do."""
    matched = target.select(*keys, lit("updated").alias("action"))
    return (
        batch.select(*keys)
        .join(matched, list(keys), "left")
        .fillna({"action": "inserted"})
    )


def upsert_by_version(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    partition_fn: PartitionFn | None = None,
) -> DataFrame:
    """Upsert whole rows, keeping the highest version of each batch key; the batch wins ties.

    A stale batch therefore cannot overwrite a revision. Null is the lowest version. Unmatched
    target rows, including those with a null in their key, pass through. Requires a single shuffle.
    """
    value_cols = [name for name in target.columns if name not in (*keys, *version_cols)]
    candidates, key_window = _union_with_key_window(
        target, batch.select(target.columns), keys, partition_fn
    )
    latest_first_window = key_window.orderBy(
        *map(desc, (*version_cols, "is_new", *value_cols))
    )
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    keep_row = (row_number().over(latest_first_window) == 1) | ~F.max("is_new").over(
        unbounded_window
    )
    return (
        candidates.withColumn("stays", keep_row).filter("stays").select(target.columns)
    )


def replace_range(
    target: DataFrame,
    batch: DataFrame,
    start: dt.date,
    end: dt.date,
    date_col: str = "date",
) -> DataFrame:
    """Replace the rows of all series from ``start`` to ``end`` inclusive with the batch."""
    in_range = col(date_col).between(date_literal(start), date_literal(end))
    return target.filter(~in_range).unionByName(batch.select(target.columns))


def _union_with_key_window(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    partition_fn: PartitionFn | None,
) -> tuple[DataFrame, WindowSpec]:
    """Return the union, with batch rows flagged by ``is_new``, and a window partitioned by key."""
    combined = target.withColumn("is_new", lit(False)).unionByName(
        batch.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    has_null_key = expr(" OR ".join(f"`{name}` IS NULL" for name in keys))
    return partition_fn(combined) if partition_fn else combined, Window.partitionBy(
        *keys, has_null_key & col("is_new")
    )
