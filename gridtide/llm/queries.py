"""Queries that run each operator with production settings on a full table in a data directory.

Large outputs are reported as digests. Queries that write an index, cache or files use a new
directory under the session's shared directory, so they are safe to run on any dataset.
"""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, sha2

from gridtide.llm import chat, execution, mixing, packing, quality, token_store
from gridtide.llm.exact_dedup import DigestIndex, mark_duplicates
from gridtide.llm.execution import Batches
from gridtide.llm.near_dedup import find_near_duplicates
from gridtide.llm.sharding import assign_shards
from gridtide.llm.substring_dedup import remove_repeated_passages
from gridtide.llm.text import normalize_whitespace
from gridtide.llm.token_counts import count_tokens
from gridtide.llm.tokenization import Tokenizer
from gridtide.session import new_run_dir, apply_default_conf

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
PACKED_END_ID = 0
STORED_END_ID = 1
N_SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_default_conf(spark).read.parquet(f"{data_dir}/documents.parquet")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and duplicate group size for each document."""
    index = DigestIndex.open(spark, new_run_dir(spark, "digest-index"))
    marked = mark_duplicates(read_documents(spark, data_dir), index)
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than a training sequence."""
    tokenizer = Tokenizer.load(spark, WORD_TOKENIZER)
    cache_dir = new_run_dir(spark, "token-counts")
    counts = count_tokens(read_documents(spark, data_dir), tokenizer, cache_dir)
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, marking the smallest id in each as kept."""
    return find_near_duplicates(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality flags, using thresholds per language and source."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("outliers", ",").alias("outliers")),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are byte-balanced, so no growth is planned."""
    return assign_shards(read_documents(spark, data_dir), N_SHARDS).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    plan = mixing.plan_mix(
        read_documents(spark, data_dir), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations for training, excluding any that are a prefix of a longer one."""
    return chat.format_conversations(
        apply_default_conf(spark).read.parquet(f"{data_dir}/conversations.parquet")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a cleaned-text digest."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    kept_sha256 = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    docs = read_documents(spark, data_dir)
    tokenizer = Tokenizer.load(spark, BYTE_TOKENIZER)
    pieces = packing.tokenize_and_split(docs, tokenizer, PACKED_END_ID, SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "row_id",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read it back and checksum each document's tokens."""

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["ids"].values.to_numpy().astype("<u4")
            bounds = batch["ids"].offsets.to_numpy()
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in zip(bounds[:-1], bounds[1:])
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    tokenizer = Tokenizer.load(spark, WORD_TOKENIZER)
    path = new_run_dir(spark, "token-store")
    token_store.write_token_store(
        read_documents(spark, data_dir), tokenizer, STORED_END_ID, path
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return execution.map_batches(
        token_store.read_token_store(spark, path), compute_checksums, schema
    )
