"""Date and timestamp helpers that are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

MICROS_PER_DAY = 86_400_000_000
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert ``timestamp`` to UTC, treating a naive datetime as already in UTC."""
    return (
        timestamp.astimezone(dt.UTC)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=dt.UTC)
    )


def utc_datetime(day: dt.date, time: dt.time = dt.time.min) -> dt.datetime:
    """Combine ``day`` and ``time`` into a UTC datetime."""
    return dt.datetime.combine(day, time, dt.UTC)


def add_days(day: dt.date | None, days: int) -> dt.date | None:
    """Add ``days`` to ``day``, clamping to the supported date range.

    ``None``, such as the max date of an empty table, is returned unchanged.
    """
    if day is None:
        return None
    return dt.date.fromordinal(
        min(max(day.toordinal() + days, 1), dt.date.max.toordinal())
    )


def date_literal(day: dt.date | None) -> Column:
    """Return a date literal, or a null date for ``None``."""
    # PySpark cannot convert dates before the year 1000, such as the placeholder 0001-01-01.
    return lit(day and day.isoformat()).cast("date")


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Return a timestamp literal, such as the run timestamp shared by all rows of a run."""
    return lit(as_utc(timestamp))


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros(`{column}`)"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}"
    return expr(f"date_from_unix_date(CAST({days} AS int))")


def parse_iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` string, returning null for other formats and invalid dates."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def date_key_sql(column: str) -> str:
    """Return SQL that converts a date column to a sortable integer key, such as 20250705."""
    return f"(year(`{column}`) * 10000 + month(`{column}`) * 100 + day(`{column}`))"
