"""Global row numbering without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from gridtide.session import materialize


def with_global_row_number(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add ``position``, a 1-based global row number. ``sort_cols`` must define a total order.

    Rows are range-partitioned, sorted and numbered locally, then shifted by a per-partition offset.
    """
    numbered = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(lit(0)).orderBy("part"))
    offsets = (
        numbered.groupBy("part")
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select("part", (cumulative_count - col("last_serial")).alias("offset"))
    )
    return numbered.join(broadcast(offsets), "part").select(
        *df.columns, (col("serial") + col("offset")).alias("position")
    )
