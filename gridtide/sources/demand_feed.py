"""Parse raw demand feed pages into typed entries, quarantine rows and request statuses.

``parse_pages`` is the expensive step. The other functions take its output, so a job can persist
it and parse each body only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from gridtide import schemas
from gridtide.functions import payloads
from gridtide.functions.dates import parse_iso_date
from gridtide.session import materialize

ENTRY_SCHEMA = "struct<period: string, respondent: string, type: string, timezone: string, value: string>"
BODY_SCHEMA = "response struct<total: string, data: array<{entry}>>"


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each raw page into one row with its ``entries`` and an error ``reason``, if any.

    ``entries`` and ``n_entries`` are null for unparseable pages. Only invalid pages keep a body.
    """
    body, document = col("body"), col("document")
    schema_ddl = f"{BODY_SCHEMA.format(entry=ENTRY_SCHEMA)}, {payloads.CORRUPT_RECORD_COLUMN} string"
    matches_schema = document[payloads.CORRUPT_RECORD_COLUMN].isNull()
    parsed_entries = transform(
        "response.data",
        lambda entry: entry.withField("period", parse_iso_date(entry["period"])),
    )
    n_bad_entries = array_size(F.filter("entries", lambda entry: ~_has_key(entry)))
    reason = payloads.payload_error(
        document, col("entries").isNotNull(), col("n_bad_entries")
    )
    return (
        pages_df.withColumn(
            "document", payloads.evaluate_once(payloads.parse_body(body, schema_ddl))
        )
        .withColumn(
            "response",
            when(matches_schema, document["response"]).otherwise(
                _parse_body_leniently(body)
            ),
        )
        .withColumn("entries", payloads.evaluate_once(parsed_entries))
        .withColumn("n_bad_entries", n_bad_entries.cast("bigint"))
        .withColumn("reason", reason)
        .select(
            "request_id",
            "ba_code",
            "timezone",
            "page_offset",
            "fetched_at",
            col("response.total").try_cast("bigint").alias("total"),
            array_size("entries").alias("n_entries"),
            "entries",
            "reason",
            "n_bad_entries",
            when(col("reason").isNotNull(), body).alias("body"),
        )
    )


def entries(parsed_df: DataFrame) -> DataFrame:
    """Return all entries with a valid key, including duplicates. Unparseable values become null."""
    return (
        parsed_df.select("request_id", "fetched_at", explode("entries").alias("entry"))
        .filter(_has_key(col("entry")))
        .select("request_id", "fetched_at", "entry.*")
        .withColumn("value", payloads.parse_decimal(col("value")))
    )


def build_quarantine_rows(parsed_df: DataFrame) -> DataFrame:
    """Build one quarantine row per fetch for pages that could not be fully loaded."""
    invalid_df = parsed_df.filter(col("reason").isNotNull()).withColumn(
        "feed", lit("demand")
    )
    return schemas.conform_to_schema(invalid_df, schemas.QUARANTINE).distinct()


def compute_request_status(parsed_df: DataFrame) -> DataFrame:
    """Classify each paginated request as ``complete``, ``exhausted`` or ``incomplete``.

    Uses the latest parseable attempt for each page. A request is exhausted when the feed ran out
    of entries before reaching its reported total, so retrying would not help.
    """
    parsed_offset = when(col("size").isNotNull(), col("page_offset"))
    status = (
        when(col("n_entries") >= col("total"), "complete")
        .when(col("last_size") == 0, "exhausted")
        .otherwise("incomplete")
    )
    return (
        _get_latest_page_counts(parsed_df)
        .groupBy("request_id")
        .agg(
            count("size").alias("n_pages"),
            coalesce(F.sum("size"), lit(0)).alias("n_entries"),
            F.max("total").alias("total"),
            max_by("size", parsed_offset).alias("last_size"),
        )
        .withColumn("status", status)
        .drop("last_size")
    )


def find_missing_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the missing offset ranges of incomplete requests, with their attempt counts.

    A range starts at an expected ``page_offset``: zero, the end of a parsed page, or the offset of
    a failed attempt. It ends at ``end_offset``, the lesser of the next known offset and the total,
    so it may span several pages. If neither is known, ``end_offset`` is null.
    """
    page_key = ["request_id", "page_offset"]
    facets = struct("ba_code", "timezone").alias("facets")
    attempts_df = materialize(
        parsed_df.select(
            *page_key, facets, "fetched_at", "n_entries", "total"
        ).distinct()
    )
    offset = col("page_offset").cast("bigint")
    expected_offsets_df = _get_latest_page_counts(attempts_df).select(
        "request_id", explode(array(lit(0), offset + col("size"))).alias("page_offset")
    )
    facets_df = attempts_df.groupBy("request_id").agg(F.max("facets").alias("facets"))
    incomplete_df = compute_request_status(attempts_df).filter(
        col("status") == "incomplete"
    )
    offset_window = Window.partitionBy("request_id").orderBy("page_offset")
    return (
        attempts_df.unionByName(expected_offsets_df.dropna(), allowMissingColumns=True)
        .groupBy(*page_key)
        .agg(
            count("fetched_at").alias("n_attempts"),
            count("n_entries").alias("n_readable"),
        )
        .join(incomplete_df.join(facets_df, "request_id"), "request_id")
        .withColumn(
            "end_offset", least(lead("page_offset").over(offset_window), "total")
        )
        .filter(col("n_readable") == 0)
        .filter(col("total").isNull() | (col("page_offset") < col("total")))
        .select("request_id", "facets.*", "page_offset", "end_offset", "n_attempts")
    )


def _get_latest_page_counts(parsed_df: DataFrame) -> DataFrame:
    """Return ``size`` and ``total`` from each page's latest parseable attempt, or null if none."""
    attempt_time = when(col("n_entries").isNotNull(), col("fetched_at"))
    return parsed_df.groupBy("request_id", "page_offset").agg(
        max_by("n_entries", attempt_time).alias("size"),
        max_by("total", attempt_time).alias("total"),
    )


def _parse_body_leniently(body: Column) -> Column:
    """Extract the response from a body, parsing each entry separately.

    This takes twice as long, but an entry that is not a JSON object cannot invalidate the others.
    """
    response = payloads.parse_json_fields(body, BODY_SCHEMA.format(entry="string"))[
        "response"
    ]
    parsed_entries = transform(
        response["data"], lambda text: payloads.parse_json_fields(text, ENTRY_SCHEMA)
    )
    return response.withField("data", parsed_entries)


def _has_key(entry: Column) -> Column:
    return (
        entry["period"].isNotNull()
        & entry["respondent"].isNotNull()
        & entry["type"].isNotNull()
    )
