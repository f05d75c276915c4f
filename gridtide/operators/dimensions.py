"""The two dimensions of the star schema: the calendar and the series registry."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, date_add, lit, lower, nullif, year

from gridtide import schemas
from gridtide.functions.holidays import NO_HOLIDAY, SATURDAY, holiday_name
from gridtide.operators.ordering import with_global_row_number

CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)


def calendar(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension, with one row per day from ``start`` to ``end`` inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    dates = offsets.select(date_add(lit(start), col("id").cast("int")).alias("date"))
    return (
        derive_calendar(dates)
        .withColumn("year", year("date"))
        .select(*schemas.CALENDAR)
    )


def derive_calendar(df: DataFrame) -> DataFrame:
    """Derive calendar attributes from the ``date`` column. Monday is day 0 of the week."""
    return df.withColumn("holiday_name", holiday_name("date")).selectExpr(
        "*",
        "weekday(date) AS dayofweek",
        f"CAST(weekday(date) >= {SATURDAY} AS int) AS is_weekend",
        "month(date) AS month",
        f"CAST(holiday_name != '{NO_HOLIDAY}' AS int) AS is_holiday",
    )


def with_calendar(df: DataFrame, calendar_df: DataFrame | None = None) -> DataFrame:
    """Left join calendar attributes on ``date``; dates outside the calendar get nulls.

    The default calendar has 7,670 rows and is broadcast. For a custom calendar, Spark chooses the
    join strategy based on its size.
    """
    calendar_df = (
        broadcast(calendar(df.sparkSession)) if calendar_df is None else calendar_df
    )
    return df.join(
        calendar_df.select("date", *schemas.CALENDAR_ATTRIBUTES), "date", "left"
    )


def series_dimension(registry: DataFrame, strict: bool = True) -> DataFrame:
    """Build the series dimension from the registry, converting empty string attributes to null.

    If ``strict``, raise ``ValueError`` on a null or duplicate ``ba_code``; otherwise keep such rows.
    """
    is_invalid = col("ba_code").isNull() | (col("count") > 1)
    invalid_key = (
        registry.groupBy("ba_code").count().filter(is_invalid).first()
        if strict
        else None
    )
    if invalid_key is not None:
        raise ValueError(
            f"Each series needs one code of its own, found {invalid_key.asDict()}"
        )
    string_cols = [
        c
        for c, dtype in schemas.REGISTRY.items()
        if dtype == "string" and c != "ba_code"
    ]
    return registry.withColumns({name: nullif(name, lit("")) for name in string_cols})


def series_catalog(registry: DataFrame) -> DataFrame:
    """Number the series in case-insensitive name order, with null names last."""
    names = registry.select("ba_code", "ba_name")
    return with_global_row_number(names, lower("ba_name").asc_nulls_last(), "ba_code")
