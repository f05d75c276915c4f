"""Directory layout of the warehouse where the jobs store their tables, seeds and models."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, expr, trunc

from gridtide import schemas
from gridtide.functions.dates import utc_date
from gridtide.operators.features import DEMAND_FEATURES
from gridtide.schemas import DEMAND_KEY, PANEL_KEY
from gridtide.sources.tables import AppendOnlyLog, Table

_HISTORY_COLUMNS = dict.fromkeys(DEMAND_FEATURES, "double")
STORED_FEATURES = {
    "date": "date",
    "ba_code": "string",
    "demand_mwh": "double",
    **_HISTORY_COLUMNS,
}
NEXT_DAY_FEATURES = {"ba_code": "string", "date": "date", **_HISTORY_COLUMNS}
SERIES_TAILS = {
    "date": "date",
    "ba_code": "string",
    "ingested_at": "timestamp",
    "demand_mwh": "double",
}

# Bucket count for tables keyed by series. Bucketing limits how many series a small batch rewrites.
SERIES_BUCKETS = 32


def _partition_by_day(timestamp_column: str) -> Callable[[], Column]:
    return lambda: utc_date(timestamp_column)


def _partition_by_month(timestamp_column: str) -> Callable[[], Column]:
    return lambda: trunc(utc_date(timestamp_column), "month")


def _partition_by_request_id() -> Column:
    """Partition by request ID range. The modulo caps the partition count for non-sequential IDs."""
    return expr("request_id div 1000000 % 1000")


class Warehouse:
    """All tables and artifacts of a deployment, under one root on a shared file system."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        table, log = self._table, self._log

        # Raw feed data.
        self.demand_raw = table(
            "demand_raw", schemas.DEMAND_READINGS, DEMAND_KEY, "period"
        )
        self.weather_raw = table(
            "weather_raw", schemas.WEATHER_READINGS, PANEL_KEY, "date"
        )
        self.weather_forecasts = table(
            "weather_forecasts",
            schemas.WEATHER_FORECASTS,
            ["request_id", "position"],
            "date",
        )

        # Quarantined, incomplete, late and rejected records.
        fetch_keys = ["feed", "request_id", "page_offset", "fetched_at"]
        request_log_args = ["request_id"], _partition_by_request_id
        self.quarantine = log(
            "quarantine",
            schemas.QUARANTINE,
            fetch_keys,
            _partition_by_day("fetched_at"),
        )
        self.incomplete_requests = table("incomplete_requests", schemas.REQUEST_STATUS)
        self.late_readings = log("late_readings", schemas.DEMAND_READINGS)
        self.rejected_scoring_requests = log(
            "rejected_scoring_requests",
            schemas.REJECTED_SCORING_REQUESTS,
            *request_log_args
        )
        self.unknown_series_requests = log(
            "unknown_series_requests",
            schemas.UNKNOWN_SERIES_REQUESTS,
            *request_log_args
        )

        # Data marts.
        self.dim_balancing_authority = table(
            "dim_balancing_authority", schemas.REGISTRY
        )
        self.dim_calendar = table("dim_calendar", schemas.CALENDAR)
        self.fct_demand = table("fct_demand", schemas.DEMAND_FACT, PANEL_KEY, "date")
        self.fct_prediction_accuracy = table(
            "fct_prediction_accuracy", schemas.PREDICTION_ACCURACY, date_column="date"
        )
        self.agg_prediction_accuracy_daily = table(
            "agg_prediction_accuracy_daily", schemas.DAILY_ACCURACY, date_column="date"
        )

        # State and feature tables maintained by the incremental and streaming jobs.
        self.scored_actuals = table(
            "scored_actuals", schemas.DEMAND_READINGS, DEMAND_KEY, "period"
        )
        self.scored_predictions = table(
            "scored_predictions", schemas.PREDICTIONS, (), "date"
        )
        self.demand_features = table(
            "demand_features", STORED_FEATURES, PANEL_KEY, "date"
        )
        self.series_tails = self._table_by_series("series_tails", SERIES_TAILS)
        self.next_day_features = self._table_by_series(
            "next_day_features", NEXT_DAY_FEATURES
        )

        # Model outputs and history.
        self.prediction_log = table(
            "prediction_log", schemas.PREDICTIONS, PANEL_KEY, "date"
        )
        self.prediction_runs = log(
            "prediction_runs", schemas.PREDICTION_RUNS, ["day"], lambda: col("day")
        )
        self.scored_instances = log("scored_instances", schemas.SCORED_INSTANCES)
        self.model_runs = self._timed_log(
            "model_runs", schemas.MODEL_RUNS, "trained_at"
        )
        self.model_releases = self._timed_log(
            "model_releases", schemas.MODEL_RELEASES, "released_at"
        )
        self.model_monitoring = self._timed_log(
            "model_monitoring", schemas.DRIFT_CHECKS, "checked_at", "feature"
        )

    @property
    def marts(self) -> dict[str, Table]:
        """The star schema tables used for reporting, keyed by name."""
        return {
            "dim_balancing_authority": self.dim_balancing_authority,
            "dim_calendar": self.dim_calendar,
            "fct_demand": self.fct_demand,
            "fct_prediction_accuracy": self.fct_prediction_accuracy,
            "agg_prediction_accuracy_daily": self.agg_prediction_accuracy_daily,
        }

    @property
    def seeds(self) -> str:
        """The directory containing the CSV seed files."""
        return self.path("seeds")

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root, *parts))

    def superseded(self) -> list[str]:
        """List the directories no longer used by any table, for cleanup by a retention policy."""
        tables = (value for value in vars(self).values() if isinstance(value, Table))
        return [directory for table in tables for directory in table.superseded()]

    def _table(
        self,
        name: str,
        schema: schemas.Schema,
        keys: Sequence[str] = (),
        date_column: str | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, keys, date_column)

    def _table_by_series(self, name: str, schema: schemas.Schema) -> Table:
        return Table(
            self.spark, self.path(name), schema, ["ba_code"], n_buckets=SERIES_BUCKETS
        )

    def _log(
        self, name: str, schema: schemas.Schema, *keys_and_partition
    ) -> AppendOnlyLog:
        return AppendOnlyLog(self.spark, self.path(name), schema, *keys_and_partition)

    def _timed_log(
        self, name: str, schema: schemas.Schema, timestamp_column: str, *extra_keys: str
    ) -> AppendOnlyLog:
        return self._log(
            name,
            schema,
            [timestamp_column, *extra_keys],
            _partition_by_month(timestamp_column),
        )
