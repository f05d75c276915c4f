"""Strict parsing of JSON payloads and their numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    lit,
    regexp_replace,
    to_json,
    when,
    xxhash64,
)

# Spark accepts single quotes and unquoted NaN by default; the JSON spec does not.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# If the schema has a string field with this name, it is populated on any schema mismatch.
CORRUPT_RECORD_COLUMN = "misfit"

DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

NOT_JSON = "not_json"
BAD_SHAPE = "bad_shape"
BAD_ENTRIES = "bad_entries"


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse a JSON object with ``schema``; missing or mismatched fields are null."""
    return from_json(
        text,
        schema,
        {**STRICT_JSON, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    )


def is_json(body: Column) -> Column:
    """Return whether ``body`` is exactly one complete JSON value. The result is never null.

    ``from_json`` stops after the first value and returns partial results for malformed input. To
    detect both, the body is wrapped in an array and followed by a sentinel, which is the second
    and last element only if the body is valid. The sentinel is the body's own hash, so a body
    cannot spoof it.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit("["), body, lit(',"'), sentinel, lit('"]'))
    elements = from_json(wrapped, "array<string>", STRICT_JSON)
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def prefix_json_strings(body: Column, prefix: str) -> Column:
    """Prepend ``prefix`` to every string in a valid JSON body, including field names."""
    return regexp_replace(body, JSON_STRING_PATTERN, f'"{prefix}$1"')


def parse_body(body: Column, schema: str) -> Column:
    """Parse ``body`` into a struct that is null if and only if the body is not valid JSON."""
    return when(is_json(body), parse_json_fields(body, schema))


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` in a single-row generator, for use as a top-level column in ``select``.

    Catalyst inlines a regular column's expression into every pushed-down filter, which would
    reparse the body for each one. Filters on a generator's output are not pushed down.
    """
    return explode(array(expression))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null, so that missing values are always null."""
    return when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; values like ``12d``, ``NaN`` or ``1,234`` give null."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def json_number(element: Column) -> Column:
    """Convert a variant holding a JSON number to a double. Strings give null, even ``"21.5"``."""
    return to_json(element).try_cast("double")


def payload_error(
    parsed_body: Column, has_valid_shape: Column, n_bad_entries: Column | None = None
) -> Column:
    """Return the error code for a ``parse_body`` result, or null if it can be fully loaded."""
    reason = when(parsed_body.isNull(), NOT_JSON).when(~has_valid_shape, BAD_SHAPE)
    return (
        reason if n_bad_entries is None else reason.when(n_bad_entries > 0, BAD_ENTRIES)
    )
