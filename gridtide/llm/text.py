"""Column expressions for text processing. Null text is always treated as an empty string."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (as long) and ``text`` (never null) to avoid column name conflicts."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), or_empty("text").alias("text")
    )


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(or_empty(text), 256))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(or_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def words(text: Column | str) -> Column:
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def symbol_count(text: Column | str) -> Column:
    """Count characters that are common in markup but rare in prose."""
    return regexp_count(or_empty(text), lit(SYMBOL_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
