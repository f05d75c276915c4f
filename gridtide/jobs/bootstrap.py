"""Bootstrap a warehouse from the source feeds or from existing logs."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridtide.functions.dates import as_utc, timestamp_literal, add_days
from gridtide.jobs import ingest
from gridtide.jobs.marts import build_marts
from gridtide.jobs.seeds import build_seeds
from gridtide.operators.fetching import HISTORY_START
from gridtide.operators.periods import between
from gridtide.operators.revisions import (
    DEMAND_VERSION_COLUMNS,
    WEATHER_VERSION_COLUMNS,
    current_demand,
    current_weather,
)
from gridtide.session import run_concurrently
from gridtide.sources.landing import Landing
from gridtide.sources.warehouse import Warehouse


def run_initial_load(
    warehouse: Warehouse,
    landing: Landing,
    run_time: dt.datetime,
    start: dt.date = HISTORY_START,
) -> None:
    """Create the tables and seeds, backfill both feeds and build the initial marts."""
    registry = landing.read("balancing_authorities")
    run_concurrently(
        warehouse.spark,
        warehouse.demand_raw.create,
        warehouse.weather_raw.create,
        warehouse.prediction_log.create,
        lambda: build_seeds(registry, warehouse.seeds),
    )
    load_range = ingest.LoadRange(start)
    ingest.ingest_demand(
        warehouse, landing.read("demand_pages"), registry, run_time, load_range
    )
    responses = landing.read("weather_responses")
    ingest.ingest_weather(
        warehouse, responses, registry, run_time, load_range, skip_marts=True
    )
    build_marts(warehouse)


def import_logs(
    warehouse: Warehouse,
    landing: Landing,
    only: Collection[str] | None = None,
    before: dt.datetime | None = None,
) -> None:
    """Initialize the seeds and tables, or ``only`` those named, from the landed logs.

    Existing tables are skipped. If ``before`` is set, tables are initialized as of that timestamp.
    """
    last_prediction_date = add_days(as_utc(before).date(), -1) if before else None

    def filter_before_cutoff(
        log_df: DataFrame, timestamp_col: str = "ingested_at"
    ) -> DataFrame:
        return (
            log_df.filter(col(timestamp_col) < timestamp_literal(before))
            if before
            else log_df
        )

    steps = {
        "seeds": lambda: build_seeds(
            landing.read("balancing_authorities"), warehouse.seeds
        ),
        "demand_raw": lambda: warehouse.demand_raw.create_from_log(
            filter_before_cutoff(landing.read("demand_readings")),
            DEMAND_VERSION_COLUMNS,
            current_demand,
        ),
        "weather_raw": lambda: warehouse.weather_raw.create_from_log(
            filter_before_cutoff(landing.read("weather_readings")),
            WEATHER_VERSION_COLUMNS,
            current_weather,
        ),
        "prediction_log": lambda: warehouse.prediction_log.create(
            between(landing.predictions(), None, last_prediction_date)
        ),
        "model_runs": lambda: warehouse.model_runs.create(
            filter_before_cutoff(landing.model_runs(), "trained_at")
        ),
        "model_monitoring": lambda: warehouse.model_monitoring.create(
            filter_before_cutoff(landing.drift_checks(), "checked_at")
        ),
    }
    run_concurrently(
        warehouse.spark, *(steps[name] for name in (steps if only is None else only))
    )
