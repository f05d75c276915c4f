"""Per-series *profiles*: base demand plus weekend, heating and cooling coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

# Ridge penalty per regressor, which stabilizes the coefficients of short series.
PENALTIES = {
    "is_weekend": 1.0,
    "heating_degree_days": 50.0,
    "cooling_degree_days": 50.0,
}

PROFILE_SCHEMA = {
    "ba_code": "string",
    "mean_demand": "double",
    "base_demand": "double",
    **{f"per_{name}": "double" for name in PENALTIES},
}


def series_profiles(df: DataFrame) -> DataFrame:
    """Fit a ridge regression per series in one aggregation. The input must not contain nulls.

    Coefficients are solved from the aggregated covariances using Cramer's rule. Regressors missing
    from ``df`` get a coefficient of 0.
    """

    def covariance_sql(left: str, right: str) -> str:
        ridge_term = f" + {PENALTIES[left]}D / count(*)" if left == right else ""
        return f"(covar_pop({min(left, right)}, {max(left, right)}){ridge_term})"

    def determinant_sql(replaced_col: str | None = None) -> str:
        columns = ["demand_mwh" if name == replaced_col else name for name in PENALTIES]
        (a, b, c), (d, e, f), (g, h, i) = (
            [covariance_sql(row, column) for column in columns] for row in PENALTIES
        )
        return f"{a} * ({e}*{i} - {f}*{h}) - {b} * ({d}*{i} - {f}*{g}) + {c} * ({d}*{h} - {e}*{g})"

    missing_cols = [
        lit(0.0).alias(name) for name in PENALTIES if name not in df.columns
    ]
    agg_exprs = [
        "avg(demand_mwh) AS mean_demand",
        *(f"avg({name}) AS mean_{name}" for name in PENALTIES),
        *(
            f"try_divide({determinant_sql(name)}, {determinant_sql()}) AS per_{name}"
            for name in PENALTIES
        ),
    ]
    intercept_sql = " - ".join(
        ["mean_demand", *(f"per_{name} * mean_{name}" for name in PENALTIES)]
    )
    return (
        df.select("*", *missing_cols)
        .groupBy("ba_code")
        .agg(*map(expr, agg_exprs))
        .withColumn("base_demand", expr(intercept_sql))
        .select(*PROFILE_SCHEMA)
    )


def typical_demand(features: list[str]) -> str:
    """Return SQL that predicts a row's demand from its joined profile and the given features."""
    terms = (f"per_{name} * {name}" for name in PENALTIES if name in features)
    return " + ".join(["base_demand", *terms])
