"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the whole conversation after every turn also stores all its prefixes. Training
on them would overweight the early turns.

The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, and empty
input gives empty output. Turns are ordered by number, with gaps allowed and null treated as -1.
Rows with the same ``conv_id`` and ``turn`` are deduplicated to the longest version. A null text is
treated as empty, a null role as ``unknown``, and a null ``conv_id`` as a regular conversation id.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gridtide.llm import execution, hot_groups
from gridtide.llm.text import or_empty

TURNS_PER_PART = 1024
HASH_LANES = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """The markup around each turn (ChatML by default) and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations that ``maximal_conversations`` retains.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``: the start and end
    offsets in ``text``, in code points, of each turn of the trained role with its closing markup.
    Conversations are split into parts every ``turns_per_part`` turn numbers to bound row size.
    """
    turns = _prepare_turns(chat_log, turns_per_part)
    retained = execution.materialize(_maximal_parts(turns), "maximal-parts")
    execution.release_shuffles(chat_log.sparkSession)
    longest_version = F.max(struct(_turn_version(), "role", "text")).alias("turn_text")
    sorted_turns = sort_array(
        collect_list(struct("turn", "turn_text.role", "turn_text.text"))
    )
    # Both aggregations reuse the partitioning of the join, so the texts are shuffled once.
    parts = (
        turns.join(execution.hint_shuffle_hash(retained), "cell", "left_semi")
        .groupBy("cell", "turn")
        .agg(longest_version)
        .groupBy("cell")
        .agg(sorted_turns.alias("turns"))
    )
    return parts.select(
        "cell.conv_id",
        "cell.part",
        size("turns").cast("long").alias("n_turns"),
        _render_turns(col("turns"), template).alias("text"),
        _trained_spans(col("turns"), template).alias("trained_spans"),
    )


def maximal_conversations(chat_log: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each conversation that is not a prefix of a longer one.

    Turns are compared by role and text. Among duplicate conversations, the smallest id is retained.
    """
    return (
        _maximal_parts(_prepare_turns(chat_log, TURNS_PER_PART))
        .select("cell.conv_id")
        .distinct()
    )


def _prepare_turns(chat_log: DataFrame, turns_per_part: int) -> DataFrame:
    """Fill null turn fields and add ``cell``, the composite key of conversation and part."""
    turn = coalesce(col("turn").cast("long"), lit(-1))
    part = call_function("div", turn, lit(turns_per_part))
    return chat_log.select(
        struct("conv_id", part.alias("part")).alias("cell"),
        turn.alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        or_empty("text").alias("text"),
    )


def _turn_version() -> Column:
    """Build the (length, digest) sort key for versions of a turn. The maximum is retained."""
    digest = [xxhash64(lit(lane), "role", "text").alias(lane) for lane in HASH_LANES]
    return struct(length("text").alias("length"), *digest)


def _maximal_parts(turns: DataFrame) -> DataFrame:
    """Return the ``cell`` keys of maximal conversations, comparing only turn digests.

    A prefix hash is the sum of one term per turn, derived from the turn's position and digest. It
    can therefore be computed as a running total, even when a conversation spans many tasks.
    """

    def with_turn_prefix_sums(df: DataFrame, totals: dict[str, Column]) -> DataFrame:
        return hot_groups.with_prefix_sums(
            df, ["conv_id"], col("part"), ["turn"], totals
        )

    by_turn = turns.groupBy("cell.conv_id", "cell.part", "turn")
    digests = by_turn.agg(F.max(_turn_version()).alias("version"))
    numbered = with_turn_prefix_sums(digests, {"position": lit(1)})
    terms = [
        xxhash64("position", f"version.{lane}").alias(f"term_{lane}")
        for lane in HASH_LANES
    ]
    terms = execution.materialize(
        numbered.select("conv_id", "part", "turn", *terms), "turn-hashes"
    )
    sums = {lane: col(f"term_{lane}").cast("decimal(38, 0)") for lane in HASH_LANES}

    proper_prefixes = with_turn_prefix_sums(terms, sums).select(*HASH_LANES).distinct()
    salted = hot_groups.with_salt(terms, "part").withColumn(
        "conversation", struct("conv_id")
    )
    conversation_hashes = salted.groupBy("conversation").agg(
        hot_groups.salt_mask_agg(),
        *[F.sum(term).alias(lane) for lane, term in sums.items()],
    )
    maximal = (
        conversation_hashes.groupBy(*HASH_LANES)
        .agg(F.min(struct("conversation", hot_groups.SALT_MASK)).alias("first"))
        .join(proper_prefixes, list(HASH_LANES), "left_anti")
        .select("first.*")
    )
    parts = salted.select("conversation", "conv_id", "part", hot_groups.SALT).distinct()
    retained = hot_groups.salted_join(parts, maximal, "conversation")
    return retained.select(struct("conv_id", "part").alias("cell"))


def _turn_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), turn.role, lit(template.after_role))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return concat(_turn_header(turn, template), turn.text, lit(template.after_text))

    return array_join(transform(turns, render_turn), "")


def _trained_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + length(_turn_header(turn, template))
        end = start + length(turn.text) + len(template.after_text)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.trained_role, with_span).otherwise(acc.spans)
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial = struct(lit(0).cast("long").alias("end"), empty_spans.alias("spans"))
    return aggregate(turns, initial, accumulate_spans).spans
