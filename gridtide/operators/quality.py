"""Data quality: declarative checks, table summaries, and per-series freshness and completeness."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    lead,
    lit,
    sort_array,
    when,
)

from gridtide.functions.dates import date_literal
from gridtide.functions.temperature import last_known_temperature
from gridtide.operators.periods import get_max_date

# Outlier threshold as a ratio to the trailing median; weather and weekend effects stay within it.
SUSPECT_FACTOR = 1.5
SUSPECT_LOOKBACK_ROWS = 7


@dataclass(frozen=True)
class TableExpectations:
    """Not-null and uniqueness constraints on the columns of one table."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()


def run_quality_checks(
    tables: Mapping[str, DataFrame],
    expectations_by_table: Mapping[str, TableExpectations],
) -> DataFrame:
    """Return one row per check with its failure count. Failed checks do not raise."""
    results = []
    for table_name, expectations in expectations_by_table.items():
        df = tables[table_name]
        checks = [_check_unique(df, column) for column in expectations.unique]
        if expectations.not_null:
            checks.append(_check_not_null(df, expectations.not_null))
        results += [
            check.select(lit(table_name).alias("mart"), "*") for check in checks
        ]
    return reduce(DataFrame.unionByName, results).select(
        "mart",
        "column_name",
        "test_name",
        "n_failures",
        (col("n_failures") == 0).alias("passed"),
    )


def summarize_table(df: DataFrame, control_col: str) -> DataFrame:
    """Return one row with the table's row count, series count, date range and control total.

    The series count and date range are null if their source column is missing.
    """
    n_series = count_distinct("ba_code") if "ba_code" in df.columns else lit(None)
    date_col = col("date") if "date" in df.columns else date_literal(None)
    return df.agg(
        count("*").alias("n_rows"),
        n_series.cast("bigint").alias("n_series"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.sum(control_col).cast("double").alias("control_total"),
    )


def compute_series_freshness(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute freshness metrics for every series in the fact table, the registry or both."""
    series_stats = fact.groupBy("ba_code").agg(
        count("*").alias("n_rows"),
        count_if(col("demand_mwh").isNull()).alias("n_null_demand"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        datediff(date_literal(get_max_date(fact)), F.max("date")).alias("days_behind"),
        last_known_temperature().alias("last_temp_mean_c"),
    )
    return (
        registry.select("ba_code", lit(True).alias("registered"))
        .join(series_stats, "ba_code", "full")
        .fillna({"registered": False, "n_rows": 0, "n_null_demand": 0})
    )


def find_series_gaps(panel: DataFrame) -> DataFrame:
    """Find ranges of consecutive days within each series where demand is null or the row is missing.

    Each row covers the days up to the next row. Rows that follow the same non-null demand are
    grouped into one gap (gaps and islands).
    """
    window = Window.partitionBy("ba_code").orderBy("date")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_null = col("demand_mwh").isNull()
    n_days = datediff(F.max("gap_end"), F.min("gap_start")) + 1
    return (
        panel.select(
            "ba_code",
            "demand_mwh",
            count("demand_mwh").over(cumulative_window).alias("gap_id"),
            when(is_null, col("date"))
            .otherwise(date_add("date", 1))
            .alias("gap_start"),
            coalesce(date_sub(lead("date").over(window), 1), "date").alias("gap_end"),
        )
        .filter(col("gap_start") <= col("gap_end"))
        .groupBy("ba_code", "gap_id")
        .agg(
            F.min("gap_start").alias("start_date"),
            F.max("gap_end").alias("end_date"),
            n_days.alias("n_days"),
            (n_days - count_if(is_null)).cast("int").alias("n_absent"),
        )
        .drop("gap_id")
    )


def find_suspect_demand(panel: DataFrame, factor: float = SUSPECT_FACTOR) -> DataFrame:
    """Return likely metering faults, each with its ``reason``. Values are not corrected.

    A value is flagged as ``not_positive``, ``stuck`` (equal to the previous two), or a ``spike`` or
    ``dip`` relative to the median of the positive values among the previous seven, which is robust
    to a few outliers. Only preceding values are used, so the latest value can be checked too.
    """
    demand = col("demand_mwh")
    baseline = col("usual")
    window = Window.partitionBy("ba_code").orderBy("date")
    lag_cols = [
        lag(demand, k).over(window) for k in range(1, SUSPECT_LOOKBACK_ROWS + 1)
    ]
    positive_values = sort_array(F.filter("earlier", lambda value: value > 0))
    median_terms = (
        f"get(positive, (size(positive) - {offset}) div 2) / 2" for offset in (0, 1)
    )
    reason = (
        when(demand <= 0, "not_positive")
        .when((demand == col("earlier")[0]) & (demand == col("earlier")[1]), "stuck")
        .when(demand > baseline * factor, "spike")
        .when(demand * factor < baseline, "dip")
    )
    return (
        panel.filter(demand.isNotNull())
        .withColumn("earlier", array(*lag_cols))
        .withColumn("positive", positive_values)
        .withColumn("usual", expr(" + ".join(median_terms)))
        .select("date", "ba_code", demand, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def _check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_counts: list[Column] = [
        count_if(col(name).isNull()).alias(name) for name in columns
    ]
    return (
        df.agg(*null_counts)
        .unpivot([], list(columns), "column_name", "n_failures")
        .withColumn("test_name", lit("not_null"))
    )


def _check_unique(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .count()
        .agg(count_if(col("count") > 1).alias("n_failures"))
        .withColumns({"column_name": lit(column), "test_name": lit("unique")})
    )
