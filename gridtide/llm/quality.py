"""Quality filters with thresholds fitted per language and source.

Word length varies by language, and source code has more symbols than news text. Only two base rules
therefore use fixed cutoffs. Otherwise, a document fails when one of its signals is far outside the
quartiles for its language and source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from gridtide.llm import execution, quantile_sketch
from gridtide.llm.text import WORD_PATTERN, let, or_empty, symbol_count, words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCS = 100


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two counts.

    ``min_spread`` is a lower bound on the interquartile range. Without it, a group of nearly
    identical documents would reject even the smallest deviation.
    """

    numerator: str
    denominator: str
    min_spread: float
    can_be_too_low: bool = False


SIGNALS = {
    "word_length": Signal(
        "word_chars", "n_words", min_spread=0.75, can_be_too_low=True
    ),
    "symbols": Signal("n_symbols", "n_words", min_spread=0.04),
    "repeated_lines": Signal("n_dup_lines", "n_lines", min_spread=0.125),
}


def sketch_signals(docs: DataFrame) -> DataFrame:
    """Build a quantile sketch of each signal per ``lang`` and ``source``.

    Only texts with at least ``MIN_WORDS`` words are included. Sketches from multiple batches can be
    stored and unioned before calling ``fit_thresholds``.
    """
    counts = let(
        words("text"), lambda word_array: _text_counts(col("text"), word_array)
    )
    signals = (
        docs.select("lang", "source", inline(array(counts)))
        .filter(col("n_words") >= MIN_WORDS)
        .select(
            "lang", "source", explode(_compute_signals(col)).alias("signal", "value")
        )
    )
    return quantile_sketch.build_sketch(signals, ["lang", "source", "signal"], "value")


def fit_thresholds(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return ``lang``, ``source`` and ``limits``, the accepted range of each signal.

    The limits are Tukey's fences, ``iqr_multiplier`` interquartile ranges beyond the quartiles. A
    group with fewer than ``min_docs`` documents falls back to the quartiles of its language, or of
    the whole corpus if the language also has too few.
    """

    def compute_quartiles(name: str, *keys: str) -> DataFrame:
        stats = quantile_sketch.quantiles(
            sketches, ["signal", *keys], {"q1": 0.25, "q3": 0.75}
        )
        has_min_docs = col("count") >= (min_docs if keys else 0)
        return stats.select(
            "signal", *keys, when(has_min_docs, struct("q1", "q3")).alias(name)
        )

    # Wrap the language in a struct to make the join null-safe.
    sketches = sketches.withColumn("language", struct("lang"))
    quartiles_by_level = (
        compute_quartiles("of_source", "language", "source")
        .join(compute_quartiles("of_language", "language"), ["signal", "language"])
        .join(broadcast(compute_quartiles("of_corpus")), "signal")
    )
    quartiles = coalesce("of_source", "of_language", "of_corpus")
    min_spread = _to_signal_map(
        {name: lit(rule.min_spread) for name, rule in SIGNALS.items()}
    )
    margin = iqr_multiplier * greatest(
        quartiles.q3 - quartiles.q1, min_spread[col("signal")]
    )
    has_low = col("signal").isin(
        [name for name, rule in SIGNALS.items() if rule.can_be_too_low]
    )
    low = when(has_low, quartiles.q1 - margin).otherwise(0.0)
    limits = struct("signal", low.alias("low"), (quartiles.q3 + margin).alias("high"))
    return quartiles_by_level.groupBy(col("language.lang").alias("lang"), "source").agg(
        sort_array(collect_list(limits)).alias("limits")
    )


def evaluate_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, text counts and quality flags for each input row.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines containing a word), ``n_dup_lines`` (those that duplicate an earlier one) and
    ``n_repeat_words`` (words covered by a 5-gram that occurs more than once). ``base_failed`` flags
    texts that are too short or too repetitive for any source, ``outliers`` lists the signals
    outside their limits, and ``kept`` is true if both checks pass.

    ``thresholds`` are fitted on ``docs`` unless provided; groups missing from them have no limits.
    Null text is treated as empty and fails. A null language or source forms its own group. Rows are
    evaluated independently, so ids may be null or duplicated. Other columns are ignored. Empty
    input returns no rows.
    """
    return _with_quality_flags(
        docs.select("doc_id", "text", "lang", "source"), thresholds
    ).select("row.doc_id", "counts.*", "base_failed", "outliers", "kept")


def drop_low_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their columns."""
    return _with_quality_flags(docs, thresholds).filter("kept").select("row.*")


def _with_quality_flags(docs: DataFrame, thresholds: DataFrame | None) -> DataFrame:
    if thresholds is None:
        sketches = execution.materialize(sketch_signals(docs), "quality-sketches")
        thresholds = execution.materialize(
            fit_thresholds(sketches), "quality-thresholds"
        )
    join_key = struct("lang", "source").alias("group")
    limits = execution.broadcast_if_small(
        thresholds.select(join_key, "limits"), thresholds.count()
    )

    def compute_counts(word_array: Column) -> Column:
        return _text_counts(
            col("text"),
            word_array,
            _count_repeated_words(word_array).alias("n_repeat_words"),
        )

    # Use a generator so the counts are evaluated once, however often later filters reference them.
    counts_expr = explode(array(let(words("text"), compute_counts))).alias("counts")
    with_counts = docs.select(struct("*").alias("row"), join_key, counts_expr)

    counts = col("counts")
    values = _compute_signals(counts.getField)
    outliers = F.filter(
        "limits", lambda limit: ~values[limit.signal].between(limit.low, limit.high)
    )
    base_failed = (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    )
    return (
        with_counts.join(limits, "group", "left")
        .withColumns(
            {"base_failed": base_failed, "outliers": coalesce(outliers.signal, array())}
        )
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
    )


def _to_signal_map(values: dict[str, Column]) -> Column:
    return map_from_arrays(lit(list(values)), array(*values.values()))


def _compute_signals(get_count) -> Column:
    """Build a map of signal names to values. ``get_count`` resolves a count name to its column."""
    return _to_signal_map(
        {
            name: try_divide(get_count(rule.numerator), get_count(rule.denominator))
            for name, rule in SIGNALS.items()
        }
    )


def _text_counts(text: Column, word_array: Column, *extra: Column) -> Column:
    def build_counts(lines: Column) -> Column:
        counts = {
            "n_words": size(word_array),
            "word_chars": F.length(array_join(word_array, "")),
            "n_symbols": symbol_count(text),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()], *extra
        )

    return let(
        F.filter(split(or_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)),
        build_counts,
    )


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in ``word_array``."""

    def get_ngram(start: Column) -> Column:
        return concat_ws(" ", F.slice(word_array, start, REPEAT_WINDOW))

    def with_position(text: Column, pos: Column) -> Column:
        return struct(text.alias("text"), pos.alias("at"))

    def count_repeat_coverage(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(transform(ngrams, with_position))
        starts = sort_array(let(sorted_ngrams, _adjacent_duplicates).at)
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(let(starts, _count_covered_words))

    ngrams = transform(
        sequence(lit(1), size(word_array) - REPEAT_WINDOW + 1), get_ngram
    )
    can_repeat = size(word_array) > REPEAT_WINDOW
    return (
        when(can_repeat, let(ngrams, count_repeat_coverage)).otherwise(0).cast("long")
    )


def _adjacent_duplicates(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngram.text.isin(
            get(ordered, index - 1).text, get(ordered, index + 1).text
        )

    return F.filter(ordered, is_duplicate)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by any n-gram at ``starts``, which must be sorted ascending."""
    covered_lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(covered_lengths, lit(0), lambda acc, length: acc + length)
