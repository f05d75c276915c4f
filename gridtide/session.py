"""Spark session setup, the shared scratch directory, and checkpoints that survive executor loss."""

import atexit
import math
import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Performance-only settings that can be changed at runtime.
TUNING_CONF = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to a few bytes each, so even a few megabytes benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Readings expand to about 30x their on-disk size in a sort, so this uses about 250 MB of memory.
TASK_INPUT_BYTES = 8 << 20

SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": str(TASK_INPUT_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * TASK_INPUT_BYTES),
}
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Intermediate data is written once and scanned in full, with one row group per task.
SCRATCH_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(TASK_INPUT_BYTES),
    "parquet.size.statistics.enabled": "false",
}

# Measurements are high-cardinality and unsorted, so dictionaries and statistics only slow writes.
PARQUET_OPTIONS_DISABLED_FOR_DOUBLES = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The daily jobs reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shared_dir_lock = threading.Lock()


def build_session(
    app_name: str = "gridtide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``.

    The defaults only affect performance; the library produces the same results in any session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return apply_default_conf(
        builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_CONF
) -> SparkSession:
    """Apply settings to a session without overriding values set by the cluster or the caller."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the partition count with the input size so that sorts do not spill to disk.

    The number of shuffle partitions is only ever increased; AQE coalesces the small ones.
    """
    if input_bytes > TASK_INPUT_BYTES:
        conf = apply_default_conf(spark, SMALL_TASK_CONF).conf
        current = conf.get(INITIAL_PARTITIONS_KEY, None) or conf.get(
            "spark.sql.shuffle.partitions"
        )
        if (required := math.ceil(2 * input_bytes / TASK_INPUT_BYTES)) > int(current):
            conf.set(INITIAL_PARTITIONS_KEY, str(required))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    On a cluster, set it with ``spark.checkpoint.dir``. A local session may leave that unset and
    falls back to a temporary directory, which is removed when the process exits.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="gridtide-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_sized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet for much smaller files, column pruning and size statistics."""
    path = new_run_dir(df.sparkSession, "rows")
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    column_options = {
        f"{option}#{name}": "false"
        for option in PARQUET_OPTIONS_DISABLED_FOR_DOUBLES
        for name in double_cols
    }
    df.write.options(**SCRATCH_PARQUET_OPTIONS, **column_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
        return [future.result() for future in futures]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the library to the workers' ``PYTHONPATH`` in local mode. Clusters use ``--py-files``."""
    sc = spark.sparkContext
    package_root = str(Path(__file__).resolve().parents[1])
    python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and package_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, package_root])
        )
