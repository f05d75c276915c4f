"""Execution helpers for the operators: materialization, Arrow batch processing and join hints."""

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from gridtide.session import add_package_to_worker_path, new_run_dir

# Bytes of text a task processes at once. The derived arrays use about 20 times as much memory.
SLICE_BYTES = 4 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BROADCAST_ROWS = 20_000

Batches = Iterator[pa.RecordBatch]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from completed steps before the next large shuffle.

    Spark frees them once their plans are garbage-collected, which it forces only every 30 minutes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` if it has few rows; otherwise its join shuffles."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow ``df`` that grows with the corpus.

    This keeps the join strategy the same at every scale. Each task builds a hash table from its
    partition of ``df``, so the wide side is shuffled but not sorted.
    """
    return df.hint("shuffle_hash")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, setting a batch byte limit unless the session already has one."""
    spark = df.sparkSession
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(SLICE_BYTES))
    add_package_to_worker_path(spark)
    return df.mapInArrow(func, schema)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches at row boundaries into slices of at most ``SLICE_BYTES`` plus one text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def group_batches_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Regroup batches that are sorted by an integer ``key`` into one batch for each key."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        _, starts, counts = np.unique(
            batch[key].to_numpy(), return_index=True, return_counts=True
        )
        for start, count in zip(starts, counts):
            if buffer and buffer[0][key][0] != batch[key][start]:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, count))
    if buffer:
        yield pa.concat_batches(buffer)
