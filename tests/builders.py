"""Test data builders. All regions, readings and payloads are synthetic."""

import datetime as dt
import json
import math
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridtide import schemas
from gridtide.sources.landing import LANDED_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
}
PANEL_SCHEMA = {"date": "date", "ba_code": "string", "demand_mwh": "double"}


def day(day_number: int) -> dt.date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return dt.date(2023, 12, 31) + dt.timedelta(days=day_number)


def at(day_number: int, hour: int = 10, minute: int = 0) -> dt.datetime:
    """Return a UTC timestamp on ``day(day_number)``."""
    return dt.datetime.combine(day(day_number), dt.time(hour, minute), dt.UTC)


def make_arrow_table(schema: schemas.Schema, rows) -> pa.Table:
    """Build a typed Arrow table from tuples, filling missing trailing columns with nulls."""
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=False)) for row in rows], arrow_schema
    )


def make_df(schema: schemas.Schema, rows=()) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def series(values, ba_code: str = "NORTH", first: int = 1) -> list[tuple]:
    """Build panel rows for one series on consecutive days."""
    return [
        (day(first + offset), ba_code, value) for offset, value in enumerate(values)
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_landing_file(landing_dir: Path, name: str, rows) -> None:
    """Append one Parquet file to a landing table."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(LANDED_TABLES[name], rows)
    )
    table_dir = landing_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def entry(day_number: int, value, **overrides) -> dict:
    """Build a demand feed entry."""
    defaults = {"respondent": "NORTH", "type": "D", "timezone": "Central"}
    return {
        "period": day(day_number).isoformat(),
        **defaults,
        "value": value,
        **overrides,
    }


def make_demand_page(
    content, request_id="r1", offset=0, fetched=None, total=None
) -> tuple:
    """Build a landed demand page from a list of entries or a raw body."""
    if isinstance(content, list):
        reported_total = len(content) if total is None else total
        content = json.dumps(
            {"response": {"total": str(reported_total), "data": content}}
        )
    return request_id, "NORTH", "Central", offset, fetched or at(20), content


def response(
    content, request_id="w1", endpoint="archive", fetched=None, ba_code="NORTH"
) -> tuple:
    """Build a landed weather response from mean temperatures keyed by day number, or a raw body."""
    if isinstance(content, dict):
        arrays = {
            f"temperature_2m_{stat}": [*content.values()]
            for stat in ("max", "min", "mean")
        }
        times = [
            day(key).isoformat() if isinstance(key, int) else key for key in content
        ]
        content = json.dumps({"daily": {"time": times, **arrays}})
    return request_id, ba_code, "Etc/GMT+6", endpoint, fetched or at(20), content


def registry(*codes: str) -> DataFrame:
    return make_df(
        schemas.REGISTRY,
        [(code, code.title(), "Central") for code in codes or ["NORTH"]],
    )


def make_seasonal_readings(n_days: int) -> tuple[list[tuple], list[tuple]]:
    """Generate demand and weather readings for four regions, with weekend and heating effects."""
    rng = random.Random(7)
    demand, weather = [], []
    for ba_code, base_load in {
        "NORTH": 9e5,
        "SOUTH": 3e5,
        "EAST": 2e6,
        "WEST": 5e4,
    }.items():
        for day_number in range(1, n_days + 1):
            temp = 8 + 6 * math.sin(day_number / 15) + rng.gauss(0, 4)
            weekend_factor = 0.85 if day(day_number).weekday() > 4 else 1
            load = base_load * (1 + 0.02 * max(18 - temp, 0)) * weekend_factor
            ingested_at = at(day_number + 1)
            for measure, stddev in (("D", 0.01), ("DF", 0.04)):
                demand.append(
                    (
                        day(day_number),
                        ba_code,
                        measure,
                        load * rng.gauss(1, stddev),
                        ingested_at,
                    )
                )
            weather.append(
                (
                    day(day_number),
                    ba_code,
                    temp + 5,
                    temp - 5,
                    temp,
                    at(day_number + 1, 10, 10),
                )
            )
    return demand, weather
