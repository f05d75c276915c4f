"""Linear initial estimate for boosting, used when ``linear_start`` is enabled.

Daily demand is largely linear in its lags. Trees approximate linear effects in small steps, and
each tree level costs a full pass over the data. A regression fits those effects in one pass, so
the trees only model the nonlinear residual and converge in far fewer iterations.
"""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

INTERCEPT = "intercept"

# Weights that predict a constant ratio of 1, i.e. demand stays at its recent level.
IDENTITY_WEIGHTS = {INTERCEPT: 1.0}

# Several terms are nearly collinear; a small L2 penalty stabilizes their coefficients.
RIDGE_PENALTY = 1e-5

# Demand-to-level ratios outside this range are outliers (faulty or exceptional readings).
INLIER_RANGE = (0.5, 1.5)
OUTLIER_WEIGHT = 1e-3


def is_inlier_sql(ratio_sql: str) -> str:
    """Return a SQL predicate that checks whether a ratio is within ``INLIER_RANGE``."""
    low, high = INLIER_RANGE
    return f"{ratio_sql} BETWEEN {low}D AND {high}D"


def clip_ratio_sql(ratio_sql: str) -> str:
    """Return SQL that clips a ratio to ``INLIER_RANGE`` so one outlier cannot dominate a sum."""
    low, high = INLIER_RANGE
    return f"least(greatest({ratio_sql}, {low}D), {high}D)"


def fit(df: DataFrame, terms: Mapping[str, str], ratio_sql: str) -> dict[str, float]:
    """Regress ``ratio_sql`` on ``terms`` (named SQL expressions) and return the coefficients.

    Outlier rows are heavily downweighted here, but not when training the trees.
    """
    train_df = df.select(
        array_to_vector(expr(f"array({', '.join(terms.values())})")).alias("features"),
        expr(f"{clip_ratio_sql(ratio_sql)} AS label"),
        expr(f"IF({is_inlier_sql(ratio_sql)}, 1D, {OUTLIER_WEIGHT}D) AS weight"),
    )
    model = LinearRegression(weightCol="weight", regParam=RIDGE_PENALTY).fit(train_df)
    coefficients = zip(terms, model.coefficients.toArray().tolist(), strict=True)
    return {INTERCEPT: model.intercept, **dict(coefficients)}


def estimate(terms: Mapping[str, str], weights: Mapping[str, float]) -> Column:
    """Return the predicted ratio, clipped to [0, 2] to guard against extreme inputs."""
    all_terms = {INTERCEPT: "1D", **terms}
    weighted_sum = " + ".join(
        f"{weight!r}D * {all_terms[name]}" for name, weight in weights.items()
    )
    return expr(f"least(greatest({weighted_sum}, 0D), 2D)")
