"""Parse scoring requests, which contain JSON arrays of precomputed feature records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, when

from gridtide import schemas
from gridtide.functions import payloads

# Parse instances as strings first, so that one malformed instance cannot invalidate the others.
BODY_SCHEMA = "instances array<string>"


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Parse each request's ``instances``, keeping the raw body and an error reason on failure."""
    instances = col("document.instances")
    return requests_df.withColumn(
        "document",
        payloads.evaluate_once(payloads.parse_body(col("body"), BODY_SCHEMA)),
    ).select(
        "request_id",
        "received_at",
        instances.alias("instances"),
        payloads.payload_error(col("document"), instances.isNotNull()).alias("reason"),
        when(instances.isNull(), col("body")).alias("body"),
    )


def instances(
    parsed_df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return one row per instance with the given feature columns; all other fields are ignored.

    A numeric feature is null unless its value is a JSON number.
    """
    schema = {
        **dict.fromkeys(numeric_cols, "variant"),
        **dict.fromkeys(categorical_cols, "string"),
    }
    record = payloads.parse_json_fields(col("text"), schemas.to_ddl(schema))
    return (
        parsed_df.select("*", posexplode("instances").alias("position", "text"))
        .withColumn("record", payloads.evaluate_once(record))
        .select(
            "request_id",
            "position",
            "received_at",
            *(
                payloads.json_number(col("record")[name]).alias(name)
                for name in numeric_cols
            ),
            *(col("record")[name].alias(name) for name in categorical_cols),
        )
    )


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the requests without a parseable ``instances`` array, with their raw bodies."""
    return parsed_df.filter(col("reason").isNotNull()).drop("instances")
