"""Mix sources to target weights using whole epochs plus a weighted sample for the remainder."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from gridtide.llm import execution, hot_groups
from gridtide.llm.text import or_empty, symbol_count, word_count

# Takes a DataFrame with one row per ``source`` and adds a non-negative ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

MAX_EPOCHS = 3
ROWS_PER_KEY_BUCKET = 1_000_000
MIN_KEY_RESOLUTION = 128


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted sources, including null, get ``default``."""
    lookup = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    weight = coalesce(try_element_at(lookup, "source"), lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_key = col("source").asc_nulls_last()
        ranges = sources.repartitionByRange(sort_key).withColumn(
            "range", spark_partition_id()
        )
        ranked = hot_groups.with_prefix_sums(
            execution.materialize(ranges, "sources"),
            [],
            col("range"),
            [sort_key],
            {"rank": lit(1)},
        )
        index = (col("rank") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, lit([*map(float, weights)])[index].alias("weight")
        )

    return assign_weights


def prose_weight(text: Column | str) -> Column:
    """Return a quality weight that is 1 for plain prose and 0.5 at one symbol per 50 bytes."""
    return 1 / (1 + 50 * symbol_count(text) / greatest(octet_length(text), lit(1)))


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size: Column | None = None,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    The budget is ``share`` of the corpus's total ``size`` (word count by default), allocated to
    sources by weight. Each target is capped at ``max_epochs`` times the source size, and the excess
    is redistributed. A source contributes as many whole epochs as fit in its target. The remainder
    is sampled without replacement (Efraimidis-Spirakis): rows are sorted by an exponential key
    divided by their ``quality`` (``prose_weight`` by default) and selected while that moves the
    source closer to its target, so each source ends within half a document of it. Keys are derived
    from hashes, so sampling is deterministic.

    Returns one row per input row: ``doc_id``, ``source``, ``fingerprint`` (of id, source and text),
    ``size``, ``source_size``, ``target`` and ``copies``. Null text has size 0, and null is treated
    as a regular source. Rows with null or non-positive quality are sampled last. Rows with null or
    duplicate ids count individually. Other columns are ignored. Empty input returns no rows.
    """
    size = word_count("text") if size is None else size
    quality = prose_weight("text") if quality is None else quality
    uniform = (
        shiftrightunsigned(xxhash64("fingerprint", lit(seed)), 12) + 0.5
    ) / 2.0**52
    log_key = log(-log(uniform)) - log(greatest("quality", lit(1e-300)))
    df = docs.select(
        "doc_id",
        "source",
        _fingerprint().alias("fingerprint"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        quality.cast("double").alias("quality"),
    )
    # Duplicate rows get the same sampling key, so collapse them to avoid skewing a bucket.
    df = df.groupBy(
        "doc_id", "source", "fingerprint", "size", log_key.alias("log_key")
    ).count()
    df = execution.materialize(df, "mix-keys")

    # The log of an exponential key has a density below 1 regardless of the weights, so a bucket
    # of this width holds a bounded number of rows even if they all come from one source.
    resolution = max(MIN_KEY_RESOLUTION, df.count() // ROWS_PER_KEY_BUCKET)
    df = hot_groups.with_salt(df, "fingerprint")
    cumulative = hot_groups.with_prefix_sums(
        df,
        within=["source"],
        bucket=floor(least("log_key", lit(1e3)) * resolution),
        order=["log_key", "doc_id"],
        totals={"size_before": col("size") * col("count")},
    )

    sources = df.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        hot_groups.salt_mask_agg(),
    )
    targets = source_targets(weight_fn(sources), share, max_epochs)
    join_key = struct("source").alias("by_source")
    with_targets = hot_groups.salted_join(
        cumulative.select("*", join_key),
        targets.select("*", join_key).drop("source"),
        "by_source",
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    is_sampled = col("size_before") + col("size") * (col("repeat") - 0.5) < remainder
    copies = (epochs + is_sampled.cast("long")).cast("int").alias("copies")
    return hot_groups.explode_range(
        with_targets, "repeat", lit(1), col("count")
    ).select("doc_id", "source", "fingerprint", "size", "source_size", "target", copies)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, keeping all columns."""
    counts = (
        plan.groupBy(struct("doc_id", "fingerprint").alias("key"))
        .agg(F.sum("copies").alias("copies"), count("*").alias("n_rows"))
        .filter("copies > 0")
    )
    counts = execution.materialize(counts, "mix-copies")
    join_key = struct("doc_id", _fingerprint().alias("fingerprint"))
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))

    # Duplicate rows share a join key. They only need numbering when the sample cutoff falls among
    # them, so that their copies do not divide evenly.
    is_uniform = col("copies") % col("n_rows") == 0
    even = execution.hint_shuffle_hash(counts.filter(is_uniform))
    uneven = counts.filter(~is_uniform)
    joined = keyed_docs.join(even, "key").withColumn("earlier", lit(0))
    if n_uneven := uneven.count():
        uneven_docs = keyed_docs.join(
            execution.broadcast_if_small(uneven, n_uneven), "key"
        )
        joined = joined.unionByName(_with_occurrence_index(uneven_docs))
    copies = floor((col("copies") + col("earlier")) / col("n_rows")).cast("int")
    return joined.withColumn("copies", copies).select(
        inline(array_repeat("row", "copies"))
    )


def source_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` column to a DataFrame with ``source_size`` and ``weight``.

    Each iteration caps the sources above their limit and redistributes the remaining budget. Only
    three sums are collected to the driver, so this scales to any number of sources.
    """
    sources = execution.materialize(sources, "source-weights")
    limit = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = col("weight") * scale > limit
        total, capped, free_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not free_weight
            or (new_scale := (share * total - capped) / free_weight) <= scale
        ):
            return sources.withColumn("target", least(col("weight") * scale, limit))
        scale = new_scale


def _with_occurrence_index(df: DataFrame) -> DataFrame:
    """Add ``earlier``, a 0-based row number per ``key``, without shuffling a key to one task."""
    df = execution.materialize(
        df.withColumn("task", spark_partition_id()), "mix-repeats"
    )
    numbered = hot_groups.with_prefix_sums(
        df,
        within=["key"],
        bucket=col("task"),
        order=["task"],
        totals={"earlier": lit(1)},
    )
    return numbered.drop("task")


def _fingerprint() -> Column:
    return xxhash64("doc_id", "source", or_empty("text"))
