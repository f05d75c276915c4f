"""Date range helpers. Filters use literal bounds to enable file skipping and partition pruning."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtide.functions.dates import date_literal


def between(
    df: DataFrame,
    start: dt.date | None,
    end: dt.date | None = None,
    date_col: str = "date",
) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive; ``None`` leaves that side unbounded."""
    if start is not None:
        df = df.filter(col(date_col) >= date_literal(start))
    if end is not None:
        df = df.filter(col(date_col) <= date_literal(end))
    return df


def get_max_date(df: DataFrame, date_col: str = "date") -> dt.date | None:
    """Return the maximum date, or ``None`` if ``df`` is empty."""
    return df.agg(F.max(date_col)).first()[0]


def get_date_bounds(
    df: DataFrame, date_col: str = "date"
) -> tuple[dt.date | None, dt.date | None]:
    """Return the minimum and maximum dates."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return min_date, max_date


def filter_to_date_bounds(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the date range of ``reference_df``, to prune it before a join on ``date``."""
    min_date, max_date = get_date_bounds(reference_df)
    return df.limit(0) if min_date is None else between(df, min_date, max_date)
