"""Index that maps each document to the reference blocks of earlier documents to compare it with.

A *block* holds a fixed number of a document's windows. Factoring a document against the blocks in
which its windows first occur finds the same matches as factoring against every earlier block. To
find those blocks without shuffling a row for every word of the corpus, the index uses three steps:

1. A window's ``seed`` is its minimizer, the minimum hash of its short word n-grams, so equal
   windows have equal seeds. Consecutive windows with the same seed form a *segment*, about twenty
   windows on average. Most segments have a seed that is in no other document and are dropped.
2. A segment that also appears in an earlier document is mapped to its first occurrence.
3. Only the first occurrences of distinct segments that share a seed are compared window by window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    shiftleft,
    shiftright,
    struct,
)

from gridtide.llm import execution
from gridtide.llm.execution import Batches, materialize
from gridtide.llm.hot_groups import (
    SALT,
    SALT_MASK,
    salted_join,
    with_salt,
    salt_mask_agg,
    with_group_summary,
)
from gridtide.llm.word_arrays import Words, window_hashes, window_minima

WINDOWS_PER_BLOCK = 128


def find_reference_blocks(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and ``blocks``, the block texts where its repeated windows first occur.

    The number of blocks per document is bounded by its length, however common its passages are.
    """
    spark = docs.sparkSession
    docs = docs.filter(col("doc_id").isNotNull())
    segments = materialize(_fingerprint_segments(docs, width), "stretches")
    shared = materialize(_filter_shared_keys(segments, "seed"), "shared-stretches")
    execution.release_shuffles(spark)

    shared = materialize(
        _with_first_occurrence(shared, "fingerprint"), "first-stretches"
    )
    seed_collisions = _filter_shared_keys(
        shared.filter("doc_id = first.doc_id"), "seed"
    )
    ranges = collect_set(struct("start", "n_windows")).alias("ranges")
    ref_docs = shared.select("first.doc_id").distinct()
    ref_docs = ref_docs.join(
        seed_collisions.groupBy("doc_id").agg(ranges), "doc_id", "left"
    )
    ref_docs = materialize(
        docs.join(ref_docs, "doc_id").dropDuplicates(["doc_id", "text"]), "holders"
    )
    execution.release_shuffles(spark)

    windows = _fingerprint_windows(ref_docs.filter(col("ranges").isNotNull()), width)
    windows = _with_first_occurrence(
        windows, "fingerprint", col("first.doc_id") < col("last")
    )
    matches = shared.select("doc_id", "first").union(windows.select("doc_id", "first"))
    start = col("first.start")
    n_windows = col("first.n_windows")
    block_ids = sequence(_block_id(start), _block_id(start + n_windows - 1))
    block_refs = matches.filter("doc_id > first.doc_id").select(
        "doc_id", col("first.doc_id").alias("holder"), explode(block_ids).alias("block")
    )
    block_refs = materialize(block_refs.distinct(), "routes")
    execution.release_shuffles(spark)
    return _fetch_blocks(block_refs, ref_docs, width)


def _block_id(window: Column) -> Column:
    return floor(window / WINDOWS_PER_BLOCK)


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    is_shared = {"is_shared": F.min("doc_id") < F.max("doc_id")}
    shared = with_group_summary(
        df, key, is_shared, ["doc_id", "start"], col("is_shared")
    )
    return shared.drop("is_shared")


def _with_first_occurrence(
    df: DataFrame, key: str, having: Column | None = None
) -> DataFrame:
    """Add ``first``, the location of the same ``key`` in the document with the smallest id."""
    # Pack start and length into one long to allow hash aggregation and take both from the same row.
    span = min_by(shiftleft(col("start").cast("long"), 32) + col("n_windows"), "doc_id")
    first = struct(
        F.min("doc_id").alias("doc_id"),
        shiftright(span, 32).alias("start"),
        (span % (1 << 32)).alias("n_windows"),
    )
    aggregations = {"first": first, "last": F.max("doc_id")}
    return with_group_summary(df, key, aggregations, ["doc_id"], having).drop(
        "last", key
    )


def _fingerprint_segments(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_windows``, ``seed`` and ``fingerprint`` for each segment.

    The fingerprint covers all of the segment's windows.
    """
    seed_words = max(width // 4, 1)

    def find_segments(batches: Batches) -> Batches:
        for batch in execution.slice_text_batches(batches):
            words = Words(batch["text"])
            n_windows = np.maximum(np.diff(words.bounds) - width + 1, 0)
            row, start = _expand_counts(n_windows)
            if not len(row):
                continue
            offsets = words.bounds[row] + start
            ngram_hashes = window_hashes(words.hashes, seed_words)
            seeds = window_minima(ngram_hashes, width - seed_words + 1)[offsets]
            first_idx = np.flatnonzero((start == 0) | (seeds != np.roll(seeds, 1)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row[first_idx]),
                    "start": start[first_idx].astype(np.int32),
                    "n_windows": np.diff(first_idx, append=len(offsets)).astype(
                        np.int32
                    ),
                    "seed": seeds[first_idx].view(np.int64),
                    "fingerprint": np.add.reduceat(
                        _fingerprints(words, width)[offsets], first_idx
                    ),
                }
            )

    schema = "doc_id long, start int, n_windows int, seed long, fingerprint long"
    return execution.map_batches(docs, find_segments, schema)


def _fingerprint_windows(ref_docs: DataFrame, width: int) -> DataFrame:
    """Return each window in ``ranges`` as a one-window segment with a block-aligned ``start``."""

    def expand_ranges(batches: Batches) -> Batches:
        for batch in execution.slice_text_batches(batches):
            words = Words(batch["text"])
            ranges = batch["ranges"].flatten()
            range_idx, offset = _expand_counts(ranges.field("n_windows").to_numpy())
            row = _expand_counts(batch["ranges"].value_lengths().to_numpy())[0][
                range_idx
            ]
            start = ranges.field("start").to_numpy()[range_idx] + offset
            # Check bounds, as a range may come from a different text with the same id.
            in_bounds = start + width <= np.diff(words.bounds)[row]
            row, start = row[in_bounds], start[in_bounds]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": (start - start % WINDOWS_PER_BLOCK).astype(np.int32),
                    "fingerprint": _fingerprints(words, width)[
                        words.bounds[row] + start
                    ],
                }
            )

    windows = execution.map_batches(
        ref_docs, expand_ranges, "doc_id long, start int, fingerprint long"
    )
    return windows.withColumn("n_windows", lit(1))


def _fetch_blocks(block_refs: DataFrame, ref_docs: DataFrame, width: int) -> DataFrame:
    """Extract each block in ``block_refs`` once and join it to the documents that reference it."""

    def extract_blocks(batches: Batches) -> Batches:
        for batch in execution.slice_text_batches(batches):
            words, requested = Words(batch["text"]), batch["wanted"].flatten()
            row = _expand_counts(batch["wanted"].value_lengths().to_numpy())[0]
            start = (
                words.bounds[row]
                + requested.field("block").to_numpy() * WINDOWS_PER_BLOCK
            )
            end = np.minimum(
                start + WINDOWS_PER_BLOCK + width - 1, words.bounds[row + 1]
            )
            valid_idx = np.flatnonzero(start + width <= end)
            spans = zip(words.starts[start[valid_idx]], words.ends[end[valid_idx] - 1])
            yield pa.record_batch(
                {
                    "holder": batch["holder"].take(row[valid_idx]),
                    "block": requested.field("block").take(valid_idx),
                    SALT_MASK: requested.field(SALT_MASK).take(valid_idx),
                    "words": pa.array(
                        [words.data[a:b].tobytes() for a, b in spans], pa.string()
                    ),
                }
            )

    block_refs = with_salt(block_refs, "doc_id")
    requested = (
        block_refs.groupBy("holder", "block")
        .agg(salt_mask_agg())
        .groupBy("holder")
        .agg(collect_list(struct("block", SALT_MASK)).alias("wanted"))
    )
    sources = ref_docs.select(col("doc_id").alias("holder"), "text").join(
        requested, "holder"
    )
    schema = f"holder long, block long, {SALT_MASK} long, words string"
    blocks = execution.map_batches(sources, extract_blocks, schema)
    join_key = struct("holder", "block").alias("address")
    doc_blocks = salted_join(
        block_refs.select("doc_id", join_key, SALT),
        blocks.select(join_key, SALT_MASK, "words"),
        "address",
    )
    return doc_blocks.groupBy("doc_id").agg(collect_set("words").alias("blocks"))


def _fingerprints(words: Words, width: int) -> np.ndarray:
    return window_hashes(words.hashes, width).view(np.int64)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each count to ``range(count)`` and return the flattened parent indices and offsets."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - (np.cumsum(counts) - counts)[parent_idx],
    )
