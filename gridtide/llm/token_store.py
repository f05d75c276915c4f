"""ORC storage for a corpus's token ids, sorted by document id.

ORC stores the ids with its integer run-length encoding, in stripes that tasks read independently.
Row indexes and Bloom filters on ``doc_id`` let a reader skip files, stripes and row groups.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from gridtide.llm import execution
from gridtide.llm.execution import Batches
from gridtide.llm.text import select_id_and_text
from gridtide.llm.tokenization import Tokenizer, with_end_id

DOCUMENT_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)
PART_SCHEMA = "part int, part_start long"

STRIPE_BYTES = 8 << 20
ROWS_PER_INDEX_ENTRY = 1000


def write_token_store(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    path: str,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the ids to a new folder at ``path``.

    Each task writes one *part*, a range partition sorted by document id. A small table of part
    offsets is written last, so a store cannot be read after an interrupted write.

    Null or empty text produces only ``end_id``. Null ids sort first. Rows with duplicate ids are
    all written, in a deterministic order. Other columns are ignored, and empty input produces an
    empty store.
    """

    def encode(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        n_written = 0
        for batch in execution.slice_text_batches(batches):
            ids, offsets = with_end_id(tokenizer.encode(batch["text"]), end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(batch.num_rows, partition_id, np.int32),
                    "start_in_part": n_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            n_written += len(ids)

    # Shuffle and sort before tokenizing, because texts are smaller than their token ids.
    ordered = (
        select_id_and_text(docs)
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
    }
    execution.map_batches(ordered, encode, DOCUMENT_SCHEMA).write.options(
        **options
    ).orc(f"{path}/ids")

    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_start = coalesce(F.sum("n_tokens").over(preceding_parts), lit(0)).alias(
        "part_start"
    )
    stored_docs = _read_ids(docs.sparkSession, path)
    part_sizes = stored_docs.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_sizes.select("part", part_start).write.orc(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    parts = spark.read.schema(PART_SCHEMA).orc(f"{path}/parts")
    start = (col("part_start") + col("start_in_part")).alias("start")
    # The parts table has only one row per writer task, so it is safe to broadcast.
    with_offsets = _read_ids(spark, path).join(broadcast(parts), "part")
    return with_offsets.select("doc_id", start, "n_tokens", "ids")


def _read_ids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).orc(f"{path}/ids")
