"""Model features for dates present in the panel.

Lags and rolling windows are based on rows within a series, not calendar days, so they span date
gaps. They exclude the current row, so a day's own demand never leaks into its features.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, struct, when

from gridtide.functions.holidays import NO_HOLIDAY
from gridtide.functions.temperature import degree_days
from gridtide.operators.facts import apply_revision, versioned_panel
from gridtide.schemas import PANEL_KEY

LAGS = {f"demand_lag_{lag}": lag for lag in (1, 2, 3, 7, 14, 28)}
ROLLING_ROWS = (7, 28)
ROLLING_MEANS = {f"demand_roll_mean_{size}": size for size in ROLLING_ROWS}
ROLLING_STDS = {f"demand_roll_std_{size}": size for size in ROLLING_ROWS}

# Maximum number of preceding rows that can affect a row's features.
MAX_LOOKBACK_ROWS = max(*LAGS.values(), *ROLLING_ROWS)

# The operator's forecast is excluded because it is not available at prediction time.
DEMAND_FEATURES = [*LAGS, *ROLLING_MEANS, *ROLLING_STDS]
CALENDAR_FEATURES = ["dayofweek", "is_weekend", "month", "is_holiday"]
WEATHER_FEATURES = ["temp_mean_c", "heating_degree_days", "cooling_degree_days"]
NUMERIC_FEATURES = [*DEMAND_FEATURES, *CALENDAR_FEATURES, *WEATHER_FEATURES]
CATEGORICAL_FEATURES = ["ba_code", "holiday_name"]

# Order of the feature columns in output tables, after the key columns.
FEATURE_LAYOUT = [
    *DEMAND_FEATURES,
    *CALENDAR_FEATURES,
    "holiday_name",
    *WEATHER_FEATURES,
]


def feature_names(df: DataFrame) -> list[str]:
    """Return the names of the feature columns present in ``df``, in model input order."""
    columns = set(df.columns)
    return [
        name for name in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES) if name in columns
    ]


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def with_lags(panel: DataFrame) -> DataFrame:
    """Add only the lag features of ``demand_mwh``."""
    window = Window.partitionBy("ba_code").orderBy("date")
    return panel.withColumns(
        {col: F.lag("demand_mwh", k).over(window) for col, k in LAGS.items()}
    )


def with_demand_features(
    panel: DataFrame, series: Sequence[str] = ("ba_code",)
) -> DataFrame:
    """Add the lags and rolling statistics of ``demand_mwh`` with a single shuffle and sort.

    Spark recomputes sliding window aggregates for every row. Summing lags takes half the time.
    """
    window_spec = f"PARTITION BY {', '.join(series)} ORDER BY date"
    return derive_demand_features(
        panel, lambda k: f"lag(demand_mwh, {k}) OVER ({window_spec})"
    )


def derive_demand_features(df: DataFrame, lag_sql: Callable[[int], str]) -> DataFrame:
    """Add lags and rolling statistics, using ``lag_sql(k)`` as the SQL for demand at lag ``k``.

    Values are centered on the latest non-null lag before summing. This avoids catastrophic
    cancellation for large values and gives constant values a standard deviation of exactly 0.
    """
    lags = range(1, MAX_LOOKBACK_ROWS + 1)
    term_templates = {
        "_known": "IF(_lag{k} IS NULL, 0D, 1D)",
        "_sum": "_offset{k}",
        "_square": "_offset{k} * _offset{k}",
    }
    sum_exprs = [
        f"{' + '.join(template.format(k=k) for k in lags[:n])} AS {name}{n}"
        for name, template in term_templates.items()
        for n in ROLLING_ROWS
    ]
    mean = "try_divide(_newest * _known{n} + _sum{n}, _known{n})"
    variance = "try_divide(_known{n} * _square{n} - _sum{n} * _sum{n}, _known{n} * (_known{n} - 1))"
    feature_exprs = [
        *(f"_lag{k} AS {name}" for name, k in LAGS.items()),
        *(f"{mean.format(n=n)} AS {name}" for name, n in ROLLING_MEANS.items()),
        *(
            f"sqrt({variance.format(n=n)}) AS {name}"
            for name, n in ROLLING_STDS.items()
        ),
    ]
    return (
        df.selectExpr("*", *(f"{lag_sql(k)} AS _lag{k}" for k in lags))
        .selectExpr("*", f"coalesce({', '.join(f'_lag{k}' for k in lags)}) AS _newest")
        .selectExpr(
            "*", *(f"coalesce(_lag{k} - _newest, 0D) AS _offset{k}" for k in lags)
        )
        .selectExpr("*", *sum_exprs)
        # Unlike a projection, a generator stops filter pushdown from duplicating these expressions.
        .select(*df.columns, expr(f"inline(array(struct({', '.join(feature_exprs)})))"))
    )


def with_context_features(df: DataFrame) -> DataFrame:
    """Add degree days and fill null holiday names with ``"none"``, if the source columns exist."""
    if "temp_mean_c" in df.columns:
        df = df.withColumns(degree_days(F.col("temp_mean_c")))
    if "holiday_name" in df.columns:
        df = df.fillna({"holiday_name": NO_HOLIDAY})
    return df


def build_features(panel: DataFrame, series: Sequence[str] = ("ba_code",)) -> DataFrame:
    """Add all features that can be derived from the panel's columns, without dropping rows."""
    return with_context_features(with_demand_features(panel, series))


def feature_changes(stored_df: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Compute the rows to upsert into a stored feature table, given new readings.

    A demand change affects the next ``MAX_LOOKBACK_ROWS`` rows. Series without new readings are
    skipped.
    """
    updates = versioned_panel(new_readings).select(
        *PANEL_KEY, F.col("demand_mwh").alias("new_version")
    )
    existing = stored_df.join(
        updates.select("ba_code").distinct(), "ba_code", "left_semi"
    ).select(*PANEL_KEY, struct("demand_mwh").alias("before"))
    window = Window.partitionBy("ba_code").orderBy("date")
    changed = ~F.col("before").eqNullSafe(struct("demand_mwh"))
    last_changed_row = F.max(when(changed, F.col("row"))).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        existing.join(updates, PANEL_KEY, "full")
        .withColumn(
            "demand_mwh",
            apply_revision(F.col("new_version"), F.col("before.demand_mwh")),
        )
        .withColumn("row", row_number().over(window))
        .withColumn("rows_since_change", F.col("row") - last_changed_row)
        .withColumn(
            "first_change",
            F.min(when(changed, F.col("row"))).over(Window.partitionBy("ba_code")),
        )
        .filter(F.col("row") >= F.col("first_change") - MAX_LOOKBACK_ROWS)
        .transform(with_demand_features)
        .filter(F.col("rows_since_change") <= MAX_LOOKBACK_ROWS)
        .select(*PANEL_KEY, "demand_mwh", *DEMAND_FEATURES)
    )
