"""Static seed data for the marts, stored as CSV to keep it human-readable."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtide import schemas
from gridtide.operators import dimensions
from gridtide.session import run_concurrently
from gridtide.sources import filesystem
from gridtide.sources.text_files import read_csv, write_csv

CALENDAR_SEED = "calendar"
REGISTRY_SEED = "registry"


def build_seeds(
    registry: DataFrame,
    seeds_dir: str,
    start: dt.date = dimensions.CALENDAR_START,
    end: dt.date = dimensions.CALENDAR_END,
) -> None:
    """Write the calendar and series registry under ``seeds_dir``, superseding earlier versions."""
    spark = registry.sparkSession
    with filesystem.new_write(spark, seeds_dir) as version_dir:
        run_concurrently(
            spark,
            lambda: write_csv(
                dimensions.calendar(spark, start, end), f"{version_dir}/{CALENDAR_SEED}"
            ),
            lambda: write_csv(
                registry.select(*schemas.REGISTRY), f"{version_dir}/{REGISTRY_SEED}"
            ),
        )


def read_calendar(spark: SparkSession, seeds_dir: str) -> DataFrame:
    """Read the calendar dimension from its seed."""
    return _read_seed(spark, seeds_dir, CALENDAR_SEED, schemas.CALENDAR)


def read_registry(
    spark: SparkSession, seeds_dir: str, strict: bool = True
) -> DataFrame:
    """Read the series dimension from its seed, validating the codes if ``strict``."""
    registry = _read_seed(spark, seeds_dir, REGISTRY_SEED, schemas.REGISTRY)
    return dimensions.series_dimension(registry, strict)


def current_version(spark: SparkSession, seeds_dir: str) -> str:
    """Return the directory name of the current seed version."""
    version_dir = filesystem.get_latest_version_dir(spark, seeds_dir)
    if version_dir is None:
        raise FileNotFoundError(f"No seeds in {seeds_dir}; build them first.")
    return version_dir.removeprefix(f"{seeds_dir}/")


def _read_seed(
    spark: SparkSession, seeds_dir: str, name: str, schema: schemas.Schema
) -> DataFrame:
    path = f"{seeds_dir}/{current_version(spark, seeds_dir)}/{name}"
    return read_csv(spark, path, schema, line_breaks=True)
