"""Exact deduplication against a persistent index of text digests."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from gridtide.llm import hot_groups
from gridtide.llm.execution import materialize
from gridtide.llm.text import digest, select_id_and_text
from gridtide.sources import filesystem


@dataclass(frozen=True)
class DigestIndex:
    """A mapping from the SHA-256 of every text seen so far to the id of its retained document.

    The index is a table bucketed and sorted by digest, so a join with it shuffles only the other
    side. Concurrent writers are not supported.
    """

    spark: SparkSession
    table: str
    n_buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> "DigestIndex":
        """Open the index at ``path``, creating an empty one if it does not exist.

        ``n_buckets`` is fixed at creation and defaults to the session's shuffle partition count.
        Allow about one bucket for every five million texts the index will hold.
        """
        path = filesystem.qualify_path(spark, path)
        metadata_path = f"{path}/buckets"
        if not filesystem.exists(spark, metadata_path):
            initial_buckets = n_buckets or spark.conf.get(
                "spark.sql.shuffle.partitions"
            )
            filesystem.write_note(spark, metadata_path, str(initial_buckets))
        filesystem.make_dirs(spark, f"{path}/digests")
        n_buckets = int(filesystem.read_text_file(spark, metadata_path))
        table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS "
            "LOCATION {folder}",
            folder=f"{path}/digests",
        )
        return cls(spark, table, n_buckets)

    def read(self) -> DataFrame:
        """Refresh and return the index table, with columns ``digest`` and ``keep_id``."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Repartition ``df`` to match the index buckets, then sort-merge join on ``digest``."""
        repartitioned = df.repartition(self.n_buckets, "digest")
        return repartitioned.join(self.read().hint("merge"), "digest", how)

    def append_new(self, entries: DataFrame) -> None:
        """Append the distinct ``entries`` not yet in the index, one sorted file per bucket."""
        self.join(entries.select("digest", "keep_id"), "left_anti").write.insertInto(
            self.table
        )


def mark_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Flag which rows to keep after deduplication, and add new texts to ``index``.

    Texts must match exactly; a null text is treated as empty. An indexed text keeps the document
    recorded in the index, and a new text keeps its largest ``doc_id``. Rerunning a batch is
    therefore idempotent, whether the earlier run completed or was interrupted.

    Returns one row per input row: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` (the number
    of rows in this batch with that text) and ``kept``. At most one of several identical rows is
    kept. Null ids sort first. Other columns are ignored, and empty input gives empty output.
    """
    digests = (
        select_id_and_text(docs)
        .groupBy("doc_id", digest("text").alias("digest"))
        .count()
    )
    salted = hot_groups.with_salt(materialize(digests, "digests"), "doc_id")
    distinct_digests = salted.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"),
        F.sum("count").alias("group_size"),
        hot_groups.salt_mask_agg(),
    )
    # Materialize so the optimizer cannot push the anti-join below the aggregation.
    distinct_digests = materialize(distinct_digests, "distinct-digests")
    index.append_new(distinct_digests)

    joined = hot_groups.salted_join(
        salted, index.join(distinct_digests.drop("keep_id")), "digest"
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (col("repeat") == 1)
    return hot_groups.explode_range(joined, "repeat", lit(1), col("count")).select(
        "doc_id", "digest", "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Deduplicate ``docs`` with ``mark_duplicates``, preserving all input columns."""
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), digest("text").alias("digest")
    )
    retained_keys = (
        mark_duplicates(docs, index)
        .filter("kept")
        .select(struct("doc_id", "digest").alias("key"))
    )
    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    return (
        keyed.join(retained_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
