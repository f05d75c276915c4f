"""CSV and JSON Lines readers and writers that round-trip data losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count

from gridtide import schemas

# Standard CSV: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads an unquoted empty field as null regardless of ``nullValue``. Using a sentinel that
# never occurs in the data prevents quoted empty strings from being read as null too.
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "nullValue": "\x00no value\x00",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Sort order is preserved across files, by file name."""
    rows.write.options(**CSV_DIALECT).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or a malformed row.

    ``line_breaks`` enables multiline parsing, which limits each file to a single task. If it is
    ``None``, an initial parallel scan checks whether any line ends inside a quoted field.
    """
    if line_breaks is None:
        has_open_quote = col("value").contains('"') & (
            regexp_count("value", lit('"')) % 2 == 1
        )
        line_breaks = spark.read.text(path).filter(has_open_quote).count() > 0
    reader = spark.read.schema(schemas.to_ddl(schema))
    return reader.options(**CSV_READ_OPTIONS, multiLine=line_breaks).csv(path)


def read_csv_columns(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Read the ``schema`` columns present in a CSV, in any order, ignoring extra columns."""
    header = spark.read.options(**CSV_DIALECT).csv(path).columns
    csv_schema = {name: schema.get(name, "string") for name in header}
    return read_csv(spark, path, csv_schema).select(
        *(name for name in schema if name in csv_schema)
    )


def write_json(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Write one JSON object per row, with explicit nulls and UTC timestamps."""
    rows.write.mode(mode).options(
        ignoreNullFields="false",
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    ).json(path)


def read_json(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on a malformed line."""
    return (
        spark.read.schema(schemas.to_ddl(schema)).option("mode", "FAILFAST").json(path)
    )
