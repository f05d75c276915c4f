"""Add per-group results to every row of skewed data without collecting a whole group in one task.

Groups are reduced with partial aggregation before the shuffle. To join the result back, each row
gets one of 64 salts, the aggregation records the group's salts in a bitmask, and the result is
replicated only for those salts. A single-row group needs one copy, while a hot key is spread over
64 join keys, which adaptive query execution splits further if they are still large.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

SALT = "_salt"
SALT_MASK = "_salts"
N_SALTS = 64
STRIDE = 1 << 14


def with_salt(df: DataFrame, *spread_by: Column | str) -> DataFrame:
    """Add a salt by hashing the ``spread_by`` columns, which should vary within a group."""
    return df.withColumn(SALT, pmod(xxhash64(*spread_by), lit(N_SALTS)).cast("int"))


def salt_mask_agg() -> Column:
    """Return an aggregate expression for the bitmask of salts present in a group."""
    return F.expr(f"bit_or(shiftleft(1L, {SALT}))").alias(SALT_MASK)


def salted_join(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner-join ``df``, salted by ``with_salt``, to ``groups``.

    ``groups`` must have one row per key and the bitmask from ``salt_mask_agg``.
    """
    one_salt = f"array(bit_count(~({SALT_MASK} | -{SALT_MASK})))"
    all_salts = (
        f"filter(sequence(0, {N_SALTS - 1}), salt -> bit_get({SALT_MASK}, salt) = 1)"
    )
    salts = F.expr(
        f"if({SALT_MASK} > 0 and bit_count({SALT_MASK}) = 1, {one_salt}, {all_salts})"
    )
    replicated = groups.withColumn(SALT, explode(salts)).drop(SALT_MASK)
    return df.join(replicated, [key, SALT]).drop(SALT)


def with_group_summary(
    df: DataFrame,
    key: str,
    aggregations: Mapping[str, Column],
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups that satisfy ``having``.

    ``df`` is evaluated twice. Rows with a null key are dropped.
    """
    df = with_salt(df, *spread_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    groups = df.groupBy(key).agg(salt_mask_agg(), *agg_exprs)
    return salted_join(df, groups if having is None else groups.filter(having), key)


def explode_range(
    df: DataFrame, col_name: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row over ``first`` to ``last`` inclusive, in chunks to bound array size."""
    chunks = df.withColumn(col_name, explode(sequence(first, last, lit(STRIDE))))
    return chunks.withColumn(
        col_name, explode(sequence(col_name, least(col(col_name) + STRIDE - 1, last)))
    )


def with_prefix_sums(
    df: DataFrame,
    within: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``totals``, partitioned by ``within``.

    Rows are ordered by ``bucket``, which must not be null, and then by ``order``. Each window spans
    only the rows of one bucket or the subtotals of one group, so the caller's choice of buckets
    bounds the work per task. Nulls in ``within`` are treated as regular key values. ``df`` is
    evaluated twice.
    """
    df = df.withColumn("_cell", struct(*within, bucket.alias("_bucket")))
    prior_buckets = (
        Window.partitionBy(*[col("_cell")[name] for name in within])
        .orderBy("_cell._bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_over(value: Column | str, window: Window) -> Column:
        return coalesce(F.sum(value).over(window), lit(0))

    bucket_offsets = (
        df.groupBy("_cell")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            "_cell",
            *[sum_over(name, prior_buckets).alias(f"_{name}") for name in totals],
        )
    )
    sums = {
        name: col(f"_{name}") + sum_over(value, prior_rows)
        for name, value in totals.items()
    }
    return (
        df.join(bucket_offsets, "_cell").withColumns(sums).drop(*bucket_offsets.columns)
    )
