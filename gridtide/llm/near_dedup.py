"""Near-duplicate detection with MinHash.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share an LSH bucket and have enough signature matches are grouped into
   candidate *clusters*. Similar texts end up in one cluster, which may also hold false positives.
3. Within each cluster, edges are verified against the full shingle sets. The result is the
   connected components of the verified edges.

Only documents in a candidate cluster are shingled a second time.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    transform,
    xxhash64,
    zeroifnull,
)

from gridtide.llm import execution, hot_groups, minhash
from gridtide.llm.components import connected_components
from gridtide.llm.execution import Batches, hint_shuffle_hash, materialize
from gridtide.llm.linking import MEMBERS_PER_BLOCK, link_within_groups
from gridtide.llm.minhash import MinHash
from gridtide.llm.text import select_id_and_text

SKETCH_SCHEMA = (
    "id long, n_shingles long, set_digest binary, minima array<int>, signature binary"
)
SHINGLES_PER_BLOCK = 250_000


def find_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document
    is kept. Text that is null or has no words matches nothing. Rows that share an id are treated as
    one document with the edges of all its texts. Rows with a null id are excluded from matching and
    kept with a null component. Other columns are ignored. Empty input returns no rows.
    """
    texts = select_id_and_text(docs).withColumnRenamed("doc_id", "id")
    sketches = materialize(_compute_sketches(texts, settings), "sketches")
    components = _find_components(texts, sketches, settings)
    return sketches.join(hint_shuffle_hash(components), "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_copies(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns."""
    dropped = find_near_duplicates(docs, settings).filter("not kept").select("doc_id")
    return docs.join(
        hint_shuffle_hash(dropped), docs["doc_id"] == dropped["doc_id"], "left_anti"
    )


def _compute_sketches(texts: DataFrame, settings: MinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in execution.slice_text_batches(batches):
            sets = settings.shingle_sets(batch["text"])
            minima = settings.minima(sets)
            offsets = np.arange(len(sets) + 1) * settings.n_hashes
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "minima": pa.ListArray.from_arrays(
                        offsets, minima.view(np.int32).ravel()
                    ),
                    "signature": [
                        row.tobytes() for row in minhash.short_signatures(minima)
                    ],
                }
            )

    return execution.map_batches(texts, sketch_batches, SKETCH_SCHEMA)


def _find_components(
    texts: DataFrame, sketches: DataFrame, settings: MinHash
) -> DataFrame:
    sketches = sketches.filter("id is not null and n_shingles > 0")
    identical_sets = hot_groups.with_group_summary(
        sketches.select("id", "set_digest"),
        "set_digest",
        {"first": F.min("id"), "last": F.max("id")},
        spread_by=["id"],
        having=col("first") < col("last"),
    )
    duplicates = materialize(
        identical_sets.filter("id > first").drop("last"), "equal-sets"
    )

    clusters = connected_components(_signature_edges(sketches, duplicates, settings))
    execution.release_shuffles(texts.sparkSession)
    edges = _verified_edges(clusters, sketches, texts, settings)
    components = connected_components(edges.union(duplicates.select("id", "first")))
    execution.release_shuffles(texts.sparkSession)
    return components


def _signature_edges(
    sketches: DataFrame, duplicates: DataFrame, settings: MinHash
) -> DataFrame:
    """Return edges connecting representatives that share a bucket and pass the signature check."""
    rows = settings.rows_per_band
    min_agreement = settings.min_agreement()

    def hash_band(band: Column) -> Column:
        return xxhash64(
            band, *[get("minima", band * rows + row) for row in range(rows)]
        )

    band_keys = transform(lit(list(range(settings.n_bands))), hash_band)
    representatives = sketches.select("id", "set_digest", band_keys.alias("keys")).join(
        hint_shuffle_hash(duplicates), ["id", "set_digest"], "left_anti"
    )
    bands = hot_groups.with_salt(
        representatives.select("id", explode("keys").alias("group")), "id"
    )

    # Near duplicates collide in many bands, so deduplicate buckets that have the same members.
    buckets = (
        bands.groupBy("group")
        .agg(
            count("*").alias("size"),
            F.min("id").alias("first"),
            F.sum(xxhash64("id").cast("decimal(38, 0)")).alias("membership"),
            hot_groups.salt_mask_agg(),
        )
        .filter("size > 1")
        .groupBy("size", "first", "membership", hot_groups.SALT_MASK)
        .agg(F.min("group").alias("group"))
        .select(
            "group",
            (col("size") / MEMBERS_PER_BLOCK).alias("group_load"),
            hot_groups.SALT_MASK,
        )
    )
    members = hot_groups.salted_join(bands, buckets, "group")

    def prune_candidates(candidates: DataFrame) -> DataFrame:
        """Drop documents with too many unshared MinHash values to reach the match threshold.

        This empties the oversized buckets that shared boilerplate creates among unrelated texts.
        """
        ids = materialize(candidates.select("id").distinct(), "crowd")
        matched = sketches.join(
            execution.broadcast_if_small(ids, ids.count()), "id", "left_semi"
        )
        minima = materialize(matched.select("id", "minima"), "crowd-minima")
        exploded = minima.select("id", posexplode("minima"))
        elements = exploded.select("id", xxhash64("pos", "col").alias("element"))
        totals = minima.groupBy("id").agg(
            (count("*") * settings.n_hashes).alias("n_elements")
        )
        shared_counts = _with_shared_count(totals, elements)
        return _filter_by_ids(
            shared_counts.filter(col("n_shared") >= min_agreement), candidates
        )

    return link_within_groups(
        members.withColumn("load", lit(1 / MEMBERS_PER_BLOCK)),
        sketches.select("id", col("signature").alias("payload")),
        lambda signatures: minhash.count_signature_matches(signatures) >= min_agreement,
        prune=prune_candidates,
    )


def _verified_edges(
    clusters: DataFrame, sketches: DataFrame, texts: DataFrame, settings: MinHash
) -> DataFrame:
    """Return edges connecting documents within each cluster whose full shingle sets are similar."""
    roots = clusters.select(col("component").alias("id"), "component").distinct()
    block_fraction = F.max("n_shingles") / SHINGLES_PER_BLOCK
    load = least(greatest(block_fraction, lit(1 / MEMBERS_PER_BLOCK)), lit(0.5))
    sizes = (
        sketches.join(hint_shuffle_hash(clusters.union(roots)), "id")
        .groupBy("id", col("component").alias("group"))
        .agg(
            load.alias("load"),
            F.min("n_shingles").alias("size"),
            F.sum("n_shingles").alias("n_elements"),
        )
    )
    agg_exprs = {"group_load": F.sum("load"), "least_size": F.min("size")}
    members = hot_groups.with_group_summary(
        materialize(sizes, "sizes"), "group", agg_exprs, ["id"]
    )
    members = materialize(members, "cluster-members")
    # The join already partitions by id, so deduplicating needs no extra shuffle.
    clustered = texts.join(
        hint_shuffle_hash(members.select("id", "group_load")), "id"
    ).distinct()
    payloads = materialize(
        clustered.withColumnRenamed("text", "payload"), "clustered-texts"
    )
    hot_group_payloads = payloads.filter("group_load > 1")

    def explode_shingles(batches: Batches) -> Batches:
        for batch in execution.slice_text_batches(batches):
            sets = settings.shingle_sets(batch["text"])
            ids = np.repeat(
                batch["id"].to_numpy(), [len(shingles) for shingles in sets]
            )
            yield pa.record_batch(
                {"id": ids, "element": np.concatenate(sets).view(np.int64)}
            )

    def prune_candidates(candidates: DataFrame) -> DataFrame:
        """Drop documents that share too few shingles to match even the smallest possible candidate.

        These heavily edited variants would otherwise be compared with every other cluster member.
        """
        docs = _filter_by_ids(
            candidates, hot_group_payloads.selectExpr("id", "payload AS text")
        )
        shingles = execution.map_batches(
            docs, explode_shingles, "id long, element long"
        )
        size, n_shared = col("size"), col("n_shared")
        min_union_size = greatest(size, size + col("least_size") - n_shared)
        can_match = 100 * n_shared >= settings.min_percent * min_union_size
        return _filter_by_ids(
            _with_shared_count(members, shingles).filter(can_match), candidates
        )

    return link_within_groups(
        members, payloads, settings.similar_texts, prune_candidates, hot_group_payloads
    )


def _with_shared_count(docs: DataFrame, elements: DataFrame) -> DataFrame:
    """Add ``n_shared``: a document's ``n_elements`` minus those that occur in no other row."""
    element_counts = elements.groupBy("element").agg(
        count("*").alias("n"), F.min("id").alias("id")
    )
    unshared = (
        element_counts.filter("n = 1").groupBy("id").agg(count("*").alias("n_own"))
    )
    n_shared = col("n_elements") - zeroifnull("n_own")
    return docs.join(hint_shuffle_hash(unshared), "id", "left").withColumn(
        "n_shared", n_shared
    )


def _filter_by_ids(ids: DataFrame, df: DataFrame) -> DataFrame:
    return df.join(hint_shuffle_hash(ids.select("id").distinct()), "id", "left_semi")
