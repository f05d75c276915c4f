"""Assign documents to size-balanced shards, colocating identical texts.

Sizes are balanced with the Karmarkar-Karp largest differencing method. The algorithm is sequential,
so it is applied hierarchically: each task partitions one chunk of the text groups, and the
resulting parts become the items of the next level. One chunk per level is deferred to the final
level, where its small items correct the imbalance left by the large ones.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, pmod, xxhash64

from gridtide.llm import execution, hot_groups
from gridtide.llm.execution import Batches
from gridtide.llm.text import digest, select_id_and_text

ITEMS_PER_CHUNK = 20_000
ROWS_PER_SLOT_BUCKET = 1_000_000
MIN_SLOT_BUCKETS = 256


def assign_shards(
    docs: DataFrame, n_shards: int, items_per_chunk: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Assign each document a shard and a slot within that shard.

    Returns one row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.
    ``size`` is the text's UTF-8 byte length plus one for a separator. Rows with identical text
    share a shard; a group larger than the average shard gets a dedicated shard, and the rest are
    balanced. Slots are zero-based positions within a shard, in a deterministic pseudorandom order.

    Null text is treated as empty. Rows with null or duplicate ids each get their own slot. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not 0 < n_shards <= items_per_chunk // 4:
        raise ValueError(
            "There must be a shard, and four items per chunk for each shard."
        )
    doc_sizes = select_id_and_text(docs).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64(digest("text")).alias("item"),
    )
    salted = hot_groups.with_salt(execution.materialize(doc_sizes, "sizes"), "doc_id")
    groups = salted.groupBy("item").agg(
        F.sum("size").alias("weight"), hot_groups.salt_mask_agg()
    )
    groups = execution.materialize(groups, "text-groups")
    shards = _partition(groups.select("item", "weight"), n_shards, items_per_chunk)
    assigned = hot_groups.salted_join(salted, groups.join(shards, "item"), "item")

    n_buckets = max(MIN_SLOT_BUCKETS, salted.count() // ROWS_PER_SLOT_BUCKET)
    return hot_groups.with_prefix_sums(
        execution.materialize(assigned.drop("weight"), "shards"),
        within=["shard"],
        bucket=pmod(xxhash64("doc_id", "item"), lit(n_buckets)),
        order=[xxhash64("doc_id", "item"), "doc_id"],
        totals={"slot": lit(1)},
    ).select("doc_id", "size", "text_crc32", "shard", "slot")


def largest_differencing(weights: Sequence[int], n_parts: int) -> np.ndarray:
    """Return a part index for each weight so that the part totals are approximately equal.

    Each weight starts as its own partial partition. The two with the largest spread between their
    heaviest and lightest parts are merged, pairing heaviest with lightest, until one remains.
    """
    # A partial partition lists its non-empty parts as (total, first item), in descending order.
    heap = [(-weight, item, [(weight, item)]) for item, weight in enumerate(weights)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        n_unpaired = n_parts - len(right)
        parts = left[:n_unpaired] + right[: n_parts - len(left)]
        for (weight, item), (merged_weight, merged_item) in zip(
            left[n_unpaired:], reversed(right)
        ):
            parts.append((weight + merged_weight, item))
            merges.append((item, merged_item))
        parts.sort(reverse=True)
        min_total = parts[-1][0] if len(parts) == n_parts else 0
        heapq.heappush(heap, (min_total - parts[0][0], tiebreaker, parts))

    assignments = [0] * len(weights)
    for part, (_, item) in enumerate(heap[0][2] if heap else []):
        assignments[item] = part
    for item, merged_item in reversed(merges):
        assignments[merged_item] = assignments[item]
    return np.array(assignments, np.int64)


def _partition(items: DataFrame, n_parts: int, items_per_chunk: int) -> DataFrame:
    """Balance items across shards by ``weight``, returning ``item`` and ``shard``."""
    items = items.withColumn("level", lit(0))
    deferred, levels = [], []
    while (n_chunks := math.ceil(items.count() / items_per_chunk)) > 1:
        chunked = items.withColumn("chunk", pmod(xxhash64("item"), lit(n_chunks)))
        deferred.append(chunked.filter("chunk = 0").drop("chunk"))
        levels.append(_partition_chunks(chunked.filter("chunk > 0"), n_chunks, n_parts))
        parts = (
            levels[-1]
            .groupBy(col("part").alias("item"))
            .agg(F.sum("weight").alias("weight"))
        )
        items = parts.withColumn("level", lit(len(levels)))

    root_chunk = reduce(DataFrame.unionByName, deferred, items).withColumn(
        "chunk", lit(0)
    )
    root = _partition_chunks(root_chunk, 1, n_parts)

    def get_root_assignments(level: int) -> DataFrame:
        return root.filter(root.level == level).select(
            "item", root.part.cast("int").alias("shard")
        )

    shards = get_root_assignments(len(levels))
    for level, members in reversed(list(enumerate(levels))):
        inherited = members.join(shards.withColumnRenamed("item", "part"), "part")
        shards = inherited.select("item", "shard").unionByName(
            get_root_assignments(level)
        )
    return shards


def _partition_chunks(items: DataFrame, n_chunks: int, n_parts: int) -> DataFrame:
    """Partition each chunk independently. The resulting ``part`` is unique across chunks."""

    def assign_parts(batches: Batches) -> Batches:
        for chunk in execution.group_batches_by_key(batches, "chunk"):
            parts = largest_differencing(chunk["weight"].to_pylist(), n_parts)
            parts += chunk["chunk"][0].as_py() * n_parts
            yield chunk.select(["level", "item", "weight"]).append_column(
                "part", pa.array(parts)
            )

    chunks = items.repartition(n_chunks, "chunk").sortWithinPartitions(
        "chunk", "level", "item"
    )
    parts = execution.map_batches(
        chunks, assign_parts, "level int, item long, weight long, part long"
    )
    return execution.materialize(parts, "shard-parts")
