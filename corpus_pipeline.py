"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last return the document columns. Each stage's output is materialized as Parquet in the session's
shared directory, so executor loss never triggers recomputation of an earlier stage.

Null and empty texts fail the quality rules, and very long texts are not truncated. A null language
or source forms its own group. Exact deduplication keeps one row with the largest id; near
deduplication keeps the smallest id. Rows with a null id are never treated as near duplicates. Extra
columns pass through until packing regardless of their names, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from gridtide.llm import (
    exact_dedup,
    execution,
    mixing,
    near_dedup,
    packing,
    quality,
    queries,
)
from gridtide.llm.tokenization import Tokenizer
from gridtide.session import new_run_dir, apply_default_conf


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers in their language and source."""
    apply_default_conf(spark)
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    index = exact_dedup.DigestIndex.open(spark, new_run_dir(spark, "digest-index"))
    return exact_dedup.drop_copies(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and assign its token ids a position in a training sequence."""
    tokenizer = Tokenizer.load(spark, queries.BYTE_TOKENIZER)
    chunks = packing.tokenize_and_split(
        docs, tokenizer, queries.PACKED_END_ID, queries.SEQUENCE_TOKENS
    )
    return packing.pack_pieces(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = execution.materialize(stage(spark, docs, sf_dir), name)
        execution.release_shuffles(spark)
    return docs
