"""Schemas and key columns for the tables that the library reads and writes.

A schema is an ordered mapping from column name to Spark SQL type. Schemas are never inferred from
files, so empty tables and all-null columns keep their types.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Schema = Mapping[str, str]

PANEL_KEY = ["date", "ba_code"]
DEMAND_KEY = ["respondent", "period", "type"]
TEMPERATURES = ["temp_max_c", "temp_min_c", "temp_mean_c"]
CALENDAR_ATTRIBUTES = ["dayofweek", "is_weekend", "month", "is_holiday", "holiday_name"]

# The demand feed's type codes for actual demand and for the operator's day-ahead forecast.
DEMAND_TYPE = "D"
OPERATOR_FORECAST_TYPE = "DF"

REGISTRY = {
    "ba_code": "string",
    "ba_name": "string",
    "feed_timezone": "string",
    "weather_city": "string",
    "weather_lat": "double",
    "weather_lon": "double",
    "weather_iana_tz": "string",
}
CALENDAR = {
    "date": "date",
    "dayofweek": "int",
    "is_weekend": "int",
    "month": "int",
    "year": "int",
    "holiday_name": "string",
    "is_holiday": "int",
}

DEMAND_PAGES = {
    "request_id": "string",
    "ba_code": "string",
    "timezone": "string",
    "page_offset": "int",
    "fetched_at": "timestamp",
    "body": "string",
}
WEATHER_RESPONSES = {
    "request_id": "string",
    "ba_code": "string",
    "timezone": "string",
    "endpoint": "string",
    "fetched_at": "timestamp",
    "body": "string",
}
SCORING_REQUESTS = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "body": "string",
}
LOOKUP_REQUESTS = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "route": "string",
    "ba_code": "string",
    "n_days": "int",
}
QUARANTINE = {
    "feed": "string",
    "request_id": "string",
    "page_offset": "int",
    "fetched_at": "timestamp",
    "ba_code": "string",
    "reason": "string",
    "n_bad_entries": "bigint",
    "body": "string",
}
REJECTED_SCORING_REQUESTS = {**SCORING_REQUESTS, "reason": "string"}
UNKNOWN_SERIES_REQUESTS = {"request_id": "bigint", "ba_code": "string"}
REQUEST_STATUS = {
    "request_id": "string",
    "n_pages": "bigint",
    "n_entries": "bigint",
    "total": "bigint",
    "status": "string",
}

DEMAND_READINGS = {
    "period": "date",
    "respondent": "string",
    "type": "string",
    "value": "double",
    "ingested_at": "timestamp",
}
WEATHER_READINGS = {
    "date": "date",
    "ba_code": "string",
    **dict.fromkeys(TEMPERATURES, "double"),
    "ingested_at": "timestamp",
}
WEATHER_FORECASTS = {
    "request_id": "string",
    "position": "int",
    "ba_code": "string",
    "fetched_at": "timestamp",
    "date": "date",
    "lead_days": "int",
    **dict.fromkeys(TEMPERATURES, "double"),
}

DEMAND_FACT = {
    "date": "date",
    "ba_code": "string",
    "demand_mwh": "double",
    "demand_forecast_mwh": "double",
    **dict.fromkeys(TEMPERATURES, "double"),
    **{name: CALENDAR[name] for name in CALENDAR_ATTRIBUTES},
}
FEATURE_SOURCE = {
    name: dtype
    for name, dtype in DEMAND_FACT.items()
    if name not in ("temp_max_c", "temp_min_c")
}

PREDICTIONS = {"date": "date", "ba_code": "string", "predicted_demand_mwh": "double"}
PREDICTION_ACCURACY = {
    **PREDICTIONS,
    "actual_demand_mwh": "double",
    "abs_error": "double",
    "pct_error": "double",
}
DAILY_ACCURACY = {
    "date": "date",
    "n_predictions": "bigint",
    "mae": "double",
    "mape": "double",
    "rmse": "double",
}
PREDICTION_RUNS = {
    "day": "date",
    "model_path": "string",
    "predicted_date": "date",
    "n_predictions": "bigint",
}
SCORED_INSTANCES = {
    "request_id": "bigint",
    "position": "int",
    "received_at": "timestamp",
    "complete": "boolean",
    "predicted_demand_mwh": "double",
}

VALIDATION_METRICS = {
    "n_train_rows": "bigint",
    "n_valid_rows": "bigint",
    "n_ba": "bigint",
    "best_iteration": "int",
    "mape": "double",
    "median_ape": "double",
    "mape_per_ba_mean": "double",
    "rmse": "double",
    "operator_mape": "double",
    "operator_rmse": "double",
}
MODEL_RUNS = {
    "trained_at": "timestamp",
    **VALIDATION_METRICS,
    "promoted": "boolean",
    "model_path": "string",
}
MODEL_RELEASES = {"released_at": "timestamp", "model_path": "string"}
DRIFT_CHECKS = {
    "feature": "string",
    "psi": "double",
    "drifted": "boolean",
    "checked_at": "timestamp",
}

# Logs imported from a legacy system store their timestamps as ISO strings.
IMPORTED_MODEL_RUNS = {
    "trained_at": "string",
    "mape_per_ba_mean": "double",
    "mape": "double",
    "rmse": "double",
    "operator_mape": "double",
    "n_train_rows": "bigint",
    "n_valid_rows": "bigint",
}
IMPORTED_DRIFT_CHECKS = {**DRIFT_CHECKS, "checked_at": "string"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``from_json``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(1).select().limit(0), schema)


def create_single_row_df(
    spark: SparkSession, schema: Schema, **values: object
) -> DataFrame:
    """Create a single-row DataFrame from literals; columns without a value are null."""
    literals = [lit(value).alias(name) for name, value in values.items()]
    return conform_to_schema(spark.range(1, numPartitions=1).select(*literals), schema)
