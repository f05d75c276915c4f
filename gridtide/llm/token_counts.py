"""Token counting with a persistent cache, so each distinct text is encoded once per tokenizer."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, octet_length

from gridtide.llm import execution, hot_groups
from gridtide.llm.execution import Batches
from gridtide.llm.text import digest, select_id_and_text, normalize_whitespace
from gridtide.llm.tokenization import Tokenizer
from gridtide.sources import filesystem

TOKEN_COUNT_SCHEMA = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    The cache is keyed by tokenizer version and the digest of the normalized text. Cache misses are
    deduplicated and tokenized in full, and their counts are appended to the cache, which does not
    support concurrent writers. Normalization never changes a count: null text becomes empty, and
    whitespace is normalized only if the tokenizer ignores it.

    Empty text has zero tokens. Ids are passed through, so they may be null or duplicated. Other
    columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    normalized = (
        normalize_whitespace("text") if tokenizer.ignores_spacing else col("text")
    )
    texts = select_id_and_text(docs).withColumn("digest", digest(normalized))
    sizes = texts.select(
        "doc_id", octet_length("text").cast("long").alias("n_bytes"), "digest"
    )
    salted = hot_groups.with_salt(execution.materialize(sizes, "digests"), "doc_id")
    distinct_digests = salted.groupBy("digest").agg(hot_groups.salt_mask_agg())

    cached = read_cached_counts(spark, tokenizer, cache_path)
    uncached = distinct_digests.select("digest").join(cached, "digest", "left_anti")
    misses = execution.materialize(uncached, "misses")
    if n_misses := misses.count():
        new_counts = _compute_token_counts(
            _distinct_uncached_texts(texts, misses, n_misses), tokenizer
        )
        new_counts.write.mode("append").parquet(_cache_folder(tokenizer, cache_path))

    counts = distinct_digests.join(
        read_cached_counts(spark, tokenizer, cache_path), "digest"
    )
    return hot_groups.salted_join(salted, counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def read_cached_counts(
    spark: SparkSession, tokenizer: Tokenizer, cache_path: str
) -> DataFrame:
    """Read the ``digest`` and ``n_tokens`` rows currently cached for this tokenizer version."""
    folder = _cache_folder(tokenizer, cache_path)
    filesystem.make_dirs(spark, folder)
    return spark.read.schema(TOKEN_COUNT_SCHEMA).parquet(folder)


def _cache_folder(tokenizer: Tokenizer, cache_path: str) -> str:
    return f"{cache_path}/tokenizer={tokenizer.version}"


def _distinct_uncached_texts(
    texts: DataFrame, misses: DataFrame, n_misses: int
) -> DataFrame:
    """Return one text per uncached digest. Duplicates are also dropped before the shuffle."""
    texts = texts.select("digest", "text")
    if n_misses <= execution.MAX_BROADCAST_ROWS:
        return texts.join(broadcast(misses), "digest", "left_semi").dropDuplicates(
            ["digest"]
        )
    return texts.dropDuplicates(["digest"]).join(misses, "digest")


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in execution.slice_text_batches(batches):
            n_tokens = pc.list_value_length(tokenizer.encode(batch["text"])).cast(
                pa.int64()
            )
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

    return execution.map_batches(texts, count_batch_tokens, TOKEN_COUNT_SCHEMA)
