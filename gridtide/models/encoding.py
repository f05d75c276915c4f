"""Encode feature columns as the input vector for the tree ensemble.

Demand varies far more between regions than between days, so trees trained on raw megawatt-hours
would waste splits separating regions. Demand values are normalized by the row's recent *level*.

Series codes can have too high a cardinality for a single index. Each code is instead encoded by
its series' *profile*, which is fitted on the training data and stored in a lookup table.
Holiday names are encoded the same way, by their effect on demand.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit, try_divide

from gridtide.models import first_guess
from gridtide.models.profiles import series_profiles, typical_demand
from gridtide.operators.features import (
    CATEGORICAL_FEATURES,
    DEMAND_FEATURES,
    LAGS,
    ROLLING_STDS,
)
from gridtide.session import materialize_sized, run_concurrently

LEVEL = "level"
INITIAL_ESTIMATE = "guess"
VECTOR = "vector"
TYPICAL = "typical_demand"
HOLIDAY_EFFECT = "holiday_effect"

# Calendar features that are stored as integers but represent categories.
CYCLES = {"dayofweek": range(7), "month": range(1, 13)}

# Source columns for the level, in priority order.
LEVEL_SOURCES = ["demand_roll_mean_28", "demand_roll_mean_7", *LAGS, "mean_demand"]

# Minimum level as a fraction of mean demand. Keeps ratios bounded for a series stuck at zero.
MIN_LEVEL_SHARE = 0.1

HOLIDAY_SCHEMA = {"holiday_name": "string", HOLIDAY_EFFECT: "double"}

# Broadcast lookup tables up to this size (about 60 MB). Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class FeatureEncoder:
    """Lookup tables, imputation means and linear weights fitted before boosting."""

    features: list[str]
    profiles: DataFrame
    holiday_effects: DataFrame
    means: dict[str, float]
    guess_weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: list[str], linear_start: bool
    ) -> "FeatureEncoder":
        """Fit the encoder on training rows with no missing values."""
        profiles_df, (holidays_df, means) = run_concurrently(
            df.sparkSession,
            lambda: materialize_sized(series_profiles(df)),
            lambda: _fit_holiday_effects_and_means(
                df, ["demand_mwh", *_unscaled_features(features)]
            ),
        )
        encoder = cls(
            features,
            profiles_df,
            holidays_df,
            means,
            guess_weights=first_guess.IDENTITY_WEIGHTS,
        )
        if not linear_start:
            return encoder
        weights = first_guess.fit(
            encoder._looked_up(df), encoder._terms(), f"demand_mwh / {LEVEL}"
        )
        return replace(encoder, guess_weights=weights)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``level``, ``guess`` (initial demand / level estimate) and the feature ``vector``."""
        features_sql = ", ".join({**self._ratios(), **self._context()}.values())
        return self._looked_up(df).select(
            *df.columns,
            LEVEL,
            first_guess.estimate(self._terms(), self.guess_weights).alias(
                INITIAL_ESTIMATE
            ),
            expr(f"array({features_sql})").alias(VECTOR),
        )

    @cached_property
    def _lookups(self) -> list[DataFrame]:
        """Profile and holiday lookups, broadcast if small to avoid shuffling wide feature rows."""
        return [
            (
                broadcast(lookup_df)
                if lookup_df.count() <= MAX_BROADCAST_ROWS
                else lookup_df
            )
            for lookup_df in (self.profiles, self.holiday_effects)
        ]

    def _looked_up(self, df: DataFrame) -> DataFrame:
        """Join the profile and holiday lookups, then add the level and typical demand."""
        recent_demand_sql = (
            f"coalesce({', '.join(LEVEL_SOURCES)}, {self.means['demand_mwh']!r}D)"
        )
        derived_cols = {
            LEVEL: expr(
                f"greatest(abs({recent_demand_sql}), {MIN_LEVEL_SHARE}D * abs(mean_demand), 1D)"
            ),
            TYPICAL: expr(typical_demand(self.features)),
        }
        profiles_df, holidays_df = self._lookups
        if "holiday_name" in self.features:
            df = df.join(holidays_df, "holiday_name", "left")
        return df.join(profiles_df, "ba_code", "left").withColumns(derived_cols)

    def _ratios(self) -> dict[str, str]:
        """Return SQL for each demand feature divided by the level. Null ratios default to 1."""
        ratios = {name: f"coalesce({name} / {LEVEL}, 1D)" for name in DEMAND_FEATURES}
        # Treat a profile as stale if its estimate is far from the row's level.
        typical_ratio = f"{TYPICAL} / {LEVEL}"
        return {
            **ratios,
            TYPICAL: f"IF({first_guess.is_inlier_sql(typical_ratio)}, {typical_ratio}, 1D)",
        }

    def _context(self) -> dict[str, str]:
        """Return SQL for non-demand features, imputing missing or unseen values as average."""
        defaults = {
            name: self.means[name] for name in _unscaled_features(self.features)
        }
        if "holiday_name" in self.features:
            defaults[HOLIDAY_EFFECT] = 1.0
        return {
            name: f"coalesce({name}, {value!r}D)" for name, value in defaults.items()
        }

    def _terms(self) -> dict[str, str]:
        """Return SQL for the linear terms, with clipped ratios and one-hot calendar features."""
        ratios = self._ratios().items()
        terms = {
            name: first_guess.clip_ratio_sql(sql)
            for name, sql in ratios
            if name not in ROLLING_STDS
        }
        for name, sql in self._context().items():
            if name in CYCLES:
                terms |= {
                    f"{name}_{n}": f"IF({name} = {n}, 1D, 0D)" for n in CYCLES[name]
                }
            else:
                terms[name] = sql
        return terms


def holiday_effects(df: DataFrame) -> DataFrame:
    """Compute demand relative to the 28-day rolling mean for each holiday name, if present."""
    if "holiday_name" not in df.columns:
        df = df.withColumn("holiday_name", lit("")).limit(0)
    effect = coalesce(
        try_divide(F.sum("demand_mwh"), F.sum("demand_roll_mean_28")), lit(1.0)
    )
    return df.groupBy("holiday_name").agg(effect.alias(HOLIDAY_EFFECT))


def _fit_holiday_effects_and_means(
    df: DataFrame, mean_cols: list[str]
) -> tuple[DataFrame, dict[str, float]]:
    """Compute holiday effects and column means in one pass by pre-aggregating per holiday."""
    group_cols = [name for name in df.columns if name == "holiday_name"]
    sums = (F.sum(name).alias(name) for name in (*mean_cols, "demand_roll_mean_28"))
    counts = (count(name).alias(f"n_{name}") for name in mean_cols)
    totals_df = materialize_sized(df.groupBy(*group_cols).agg(*sums, *counts))
    means_df = totals_df.selectExpr(
        *(f"try_divide(sum({c}), sum(n_{c})) AS {c}" for c in mean_cols)
    )
    return materialize_sized(holiday_effects(totals_df)), means_df.first().asDict()


def _unscaled_features(features: list[str]) -> list[str]:
    return [
        name
        for name in features
        if name not in (*DEMAND_FEATURES, *CATEGORICAL_FEATURES)
    ]
