"""Read-only access to the landing zone for feeds, requests and imported logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridtide import schemas
from gridtide.session import scale_partitions
from gridtide.sources import filesystem

LANDED_TABLES = {
    "balancing_authorities": schemas.REGISTRY,
    "demand_readings": schemas.DEMAND_READINGS,
    "weather_readings": schemas.WEATHER_READINGS,
    "demand_pages": schemas.DEMAND_PAGES,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "prediction_log": schemas.PREDICTIONS,
    "scoring_requests": schemas.SCORING_REQUESTS,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "model_runs": schemas.IMPORTED_MODEL_RUNS,
    "model_monitoring": schemas.IMPORTED_DRIFT_CHECKS,
}

# Split a large backlog into micro-batches, so that a restart reprocesses only the last one.
FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Landing:
    """A directory that holds each input as ``<name>.parquet``, either a file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a landing table with its declared schema."""
        self._size_tasks(name)
        return self.spark.read.schema(schemas.to_ddl(LANDED_TABLES[name])).parquet(
            self._path(name)
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a landing table as a stream that processes each file once, regardless of its age."""
        self._size_tasks(name)
        reader = self.spark.readStream.schema(
            schemas.to_ddl(LANDED_TABLES[name])
        ).options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def predictions(self) -> DataFrame:
        """Read the prediction log, which is empty until the first model has run."""
        return self._read_log("prediction_log", schemas.PREDICTIONS)

    def model_runs(self) -> DataFrame:
        """Read training runs with ``trained_at`` cast to a timestamp; empty if there is no log."""
        return self._read_log("model_runs", schemas.MODEL_RUNS)

    def drift_checks(self) -> DataFrame:
        """Read drift checks with ``checked_at`` cast to a timestamp; empty if there is no log."""
        return self._read_log("model_monitoring", schemas.DRIFT_CHECKS)

    def _read_log(self, name: str, schema: schemas.Schema) -> DataFrame:
        if not filesystem.exists(self.spark, self._path(name)):
            return schemas.create_empty_df(self.spark, schema)
        return schemas.conform_to_schema(self.read(name), schema)

    def _size_tasks(self, name: str) -> None:
        scale_partitions(self.spark, filesystem.size(self.spark, self._path(name)))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
