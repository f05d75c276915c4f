"""Publish dashboard feeds and serve lookup requests from the warehouse."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridtide import schemas
from gridtide.functions.dates import add_days
from gridtide.operators import accuracy, dimensions, governance, lookups
from gridtide.session import run_concurrently
from gridtide.sources import filesystem
from gridtide.sources.text_files import read_json, write_json
from gridtide.sources.warehouse import Warehouse

ACCURACY_FEED_SCHEMA = {**schemas.DAILY_ACCURACY, "date": "string"}


def publish(warehouse: Warehouse, output_dir: str, today: dt.date) -> str:
    """Write all dashboard feeds as JSON lines to a new version directory and return its path."""
    fact = warehouse.fct_demand.read()
    predictions = warehouse.prediction_log.read()
    feeds = {
        "series": dimensions.series_catalog(warehouse.dim_balancing_authority.read()),
        "timelines": lookups.forecast_timeline(fact, predictions, today),
        "series_accuracy": accuracy.series_accuracy(
            _read_recent_errors(warehouse, today)
        ),
        "daily_accuracy": _days_with_mape(
            warehouse.agg_prediction_accuracy_daily.read()
        ),
        "model": governance.scorecard(warehouse.model_runs.read()),
        "drift": governance.latest_drift_check(warehouse.model_monitoring.read()),
    }
    with filesystem.new_write(warehouse.spark, output_dir) as version_dir:
        write_tasks = (
            partial(write_json, df, f"{version_dir}/{name}")
            for name, df in feeds.items()
        )
        run_concurrently(warehouse.spark, *write_tasks)
    return version_dir


def export_accuracy_feed(daily_accuracy: DataFrame, path: str) -> DataFrame:
    """Write days with a non-null MAPE as JSON lines in date order and return the exported rows."""
    write_json(_days_with_mape(daily_accuracy), path)
    return read_json(daily_accuracy.sparkSession, path, ACCURACY_FEED_SCHEMA)


def run_lookups(
    warehouse: Warehouse, requests: DataFrame, today: dt.date
) -> dict[str, DataFrame]:
    """Return history and accuracy responses, keyed by route. Neither requires a model."""
    return {
        lookups.HISTORY_ROUTE: lookups.look_up_history(
            lookups.filter_by_route(requests, lookups.HISTORY_ROUTE),
            warehouse.fct_demand.read(),
        ),
        lookups.ACCURACY_ROUTE: lookups.look_up_accuracy(
            lookups.filter_by_route(requests, lookups.ACCURACY_ROUTE),
            _read_recent_errors(warehouse, today),
        ),
    }


def _read_recent_errors(warehouse: Warehouse, today: dt.date) -> DataFrame:
    return warehouse.fct_prediction_accuracy.read(
        add_days(today, -accuracy.RECENT_DAYS)
    )


def _days_with_mape(daily_accuracy: DataFrame) -> DataFrame:
    return daily_accuracy.filter(col("mape").isNotNull()).orderBy("date")
