"""Parse landed weather responses into daily observations, daily forecasts and quarantine rows.

``parse_responses`` does the expensive parsing; the other functions consume its output.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    datediff,
    lit,
    posexplode,
    struct,
    transform,
    try_parse_json,
    when,
)

from gridtide import schemas
from gridtide.functions import payloads
from gridtide.functions.dates import parse_iso_date, utc_date

ARCHIVE = "archive"
FORECAST = "forecast"
FORECAST_DAYS = 7

# Maps each temperature column to its source array in the feed.
TEMPERATURE_ARRAYS = {
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
    "temp_mean_c": "temperature_2m_mean",
}

# Parse temperatures as variants to distinguish the number 21.5 from the string "21.5".
BODY_SCHEMA = "daily struct<time: array<string>, {}>, {} string".format(
    ", ".join(f"{name}: array<variant>" for name in TEMPERATURE_ARRAYS.values()),
    payloads.CORRUPT_RECORD_COLUMN,
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into one row with a ``days`` array and, if invalid, an error ``reason``.

    ``days`` is null unless all four arrays are present and of equal length, because otherwise
    temperatures cannot be reliably aligned with dates. Only invalid responses retain their body.
    """
    document = col("document")
    daily = col("daily")
    matches_schema = document[payloads.CORRUPT_RECORD_COLUMN].isNull()
    daily_with_fallback = when(matches_schema, document["daily"]).otherwise(
        _parse_body_leniently(col("body"))
    )
    arrays = [daily[field].alias(name) for name, field in TEMPERATURE_ARRAYS.items()]
    n_days = array_size(daily["time"])
    lengths_match = reduce(and_, (array_size(array) == n_days for array in arrays))
    has_valid_arrays = coalesce(lengths_match, lit(False))
    invalid_dates = F.filter(daily["time"], lambda text: parse_iso_date(text).isNull())
    return (
        responses.withColumn(
            "document",
            payloads.evaluate_once(payloads.parse_body(col("body"), BODY_SCHEMA)),
        )
        .withColumn("daily", payloads.evaluate_once(daily_with_fallback))
        .withColumn(
            "n_bad_entries",
            when(has_valid_arrays, array_size(invalid_dates)).cast("bigint"),
        )
        .withColumn(
            "reason",
            payloads.payload_error(document, has_valid_arrays, col("n_bad_entries")),
        )
        .select(
            "request_id",
            "ba_code",
            "endpoint",
            "fetched_at",
            when(
                has_valid_arrays, arrays_zip(daily["time"].alias("time"), *arrays)
            ).alias("days"),
            "reason",
            "n_bad_entries",
            when(col("reason").isNotNull(), col("body")).alias("body"),
        )
    )


def extract_daily_observations(parsed: DataFrame) -> DataFrame:
    """Return one row per archive response and day, without deduplicating across responses."""
    return _explode_days(parsed, ARCHIVE).distinct()


def extract_daily_forecasts(
    parsed: DataFrame, horizon: int = FORECAST_DAYS
) -> DataFrame:
    """Return the first ``horizon`` days of each forecast response, with their lead time in days."""
    forecasts = (
        _explode_days(parsed, FORECAST)
        .filter(col("position") < horizon)
        .withColumn("lead_days", datediff("date", utc_date("fetched_at")))
    )
    return forecasts.select(*schemas.WEATHER_FORECASTS).distinct()


def get_latest_observations(parsed: DataFrame) -> DataFrame:
    """Return the latest archive reading per series and day, with fetch time as ``ingested_at``."""
    version = struct("fetched_at", "request_id", "position", *schemas.TEMPERATURES)
    return (
        _explode_days(parsed, ARCHIVE)
        .groupBy(*schemas.PANEL_KEY)
        .agg(F.max(version).alias("latest"))
        .select(
            *schemas.PANEL_KEY,
            *(f"latest.{name}" for name in schemas.TEMPERATURES),
            col("latest.fetched_at").alias("ingested_at"),
        )
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Return one quarantine row per fetch for responses that could not be fully loaded."""
    invalid = parsed.filter(col("reason").isNotNull()).withColumns(
        {"feed": lit("weather"), "page_offset": lit(0)}
    )
    return schemas.conform_to_schema(invalid, schemas.QUARANTINE).distinct()


def _parse_body_leniently(body: Column) -> Column:
    """Parse the daily arrays element by element, so a malformed temperature affects no others.

    Temperatures are first read as strings. Prefixing every JSON string prevents ``"21.5"`` from
    being parsed as a number.
    """
    fields_ddl = ", ".join(
        f"_{name}: array<string>" for name in TEMPERATURE_ARRAYS.values()
    )
    prefixed_body = payloads.prefix_json_strings(body, "_")
    raw_arrays = payloads.parse_json_fields(
        prefixed_body, f"_daily struct<{fields_ddl}>"
    )["_daily"]
    time = payloads.parse_json_fields(body, "daily struct<time: array<string>>")[
        "daily"
    ]["time"]
    temperatures = (
        transform(raw_arrays[f"_{name}"], lambda text: try_parse_json(text)).alias(name)
        for name in TEMPERATURE_ARRAYS.values()
    )
    return struct(time.alias("time"), *temperatures)


def _explode_days(parsed: DataFrame, endpoint: str) -> DataFrame:
    return (
        parsed.filter(col("endpoint") == endpoint)
        .select("*", posexplode("days").alias("position", "day"))
        .select(
            "request_id",
            "position",
            "ba_code",
            "fetched_at",
            parse_iso_date(col("day.time")).alias("date"),
            *(
                payloads.json_number(col("day")[name]).alias(name)
                for name in TEMPERATURE_ARRAYS
            ),
        )
        .filter(col("date").isNotNull())
    )
