from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    nullif,
    spark_partition_id,
)

from gridtide.llm import hot_groups
from tests.builders import collect_tuples


def test_group_summary_preserves_rows_and_distributes_skewed_key(
    spark, many_partitions
):
    df = spark.range(3000).withColumn("key", expr("if(id % 3 > 0, id, -1)"))
    result = hot_groups.with_group_summary(
        df, "key", {"n": count("*")}, spread_by=["id"]
    )
    rows = collect_tuples(result.select("id", "n", spark_partition_id()))
    assert [row[:2] for row in rows] == [(n, 1 if n % 3 else 1000) for n in range(3000)]
    assert len({partition for _, n, partition in rows if n > 1}) > 4


def test_prefix_sums_span_buckets_and_reset_per_group(spark):
    df = spark.range(100).withColumn("parity", nullif(col("id") % 2, lit(0)))
    result = hot_groups.with_prefix_sums(
        df, ["parity"], floor(col("id") / 7), ["id"], {"before": col("id")}
    )
    assert collect_tuples(result, "id", "before") == [
        (n, sum(range(n % 2, n, 2))) for n in range(100)
    ]


def test_explode_range_is_contiguous_across_strides(spark):
    ends = range(hot_groups.STRIDE - 1, hot_groups.STRIDE + 2)
    result = hot_groups.explode_range(
        spark.range(ends.start, ends.stop), "n", lit(1), col("id")
    )
    assert collect_tuples(result) == [
        (end, n) for end in ends for n in range(1, end + 1)
    ]
