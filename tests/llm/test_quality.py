import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridtide.llm import execution, quality, quantile_sketch, queries
from tests.builders import collect_tuples
from tests.llm.corpora import (
    documents,
    read_document_rows,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_counts(doc_id, text, *_):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        *(
            doc_id,
            len(tokens),
            len("".join(tokens)),
            len(re.findall("[#*$%&|<>]", text or "")),
        ),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def table(seed):
    return " | ".join(words(generate_text(seed, 30)))


def test_quality_rules_query_matches_reference_counts_and_labels(
    spark, data_dir, capsys
):
    quality_df = queries.quality_rules(spark, data_dir)
    assert collect_tuples(quality_df, *BASE_COLUMNS) == sorted(
        compute_base_counts(*row) for row in read_document_rows(data_dir)
    )
    assert not re.search("Python|Arrow", get_physical_plan(quality_df, capsys))

    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], map(bool, labels["quality"]), strict=True))
    predictions = collect_tuples(quality_df.filter("not base_failed"), "doc_id", "kept")
    assert (
        np.mean(
            [
                is_kept == label_by_id[i]
                for i, is_kept in predictions
                if i in label_by_id
            ]
        )
        > 0.98
    )


def test_handles_edge_case_and_repetitive_rows():
    rng = random.Random(1)
    fragments = ["a ", "b ", "c\n", "c\r\n", " \n"]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(80)
    ]
    rows.append(
        (200, f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}")
    )
    quality_df = quality.evaluate_quality(documents(rows))
    assert collect_tuples(quality_df, *BASE_COLUMNS) == sort_rows(
        compute_base_counts(*row) for row in rows
    )
    assert quality_df.filter("kept is null or (kept and base_failed)").isEmpty()


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_outlier_thresholds_are_per_source(monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = [(n, generate_text(n, 30), "en", "news") for n in range(400)]
    rows += [(1000 + n, table(n), "en", None) for n in range(100)]
    outliers = [
        (-1, table("a"), "en", "news"),
        (-2, table("b"), "en", "rare"),
        (-3, table("c")),
    ]
    assert collect_tuples(
        quality.drop_low_quality(documents(rows + outliers))
    ) == collect_tuples(documents(rows))


def test_merged_batch_sketches_match_full_dataset_thresholds(data_dir):
    rows = read_document_rows(data_dir)
    full_sketch, *batch_sketches = (
        quality.sketch_signals(documents(r)) for r in (rows, rows[::2], rows[1::2])
    )
    merged_thresholds_df = quality.fit_thresholds(
        batch_sketches[0].union(batch_sketches[1]), min_docs=5
    )
    assert collect_tuples(merged_thresholds_df) == collect_tuples(
        quality.fit_thresholds(full_sketch, min_docs=5)
    )


def test_quantiles_are_within_relative_error_bound(spark):
    values = np.append(np.zeros(600), np.random.default_rng(0).lognormal(0, 3, 2001))
    df = spark.createDataFrame([(v,) for v in [None, *values.tolist()]], "value double")
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimated = quantile_sketch.quantiles(
        quantile_sketch.build_sketch(df, [], "value"), [], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert estimated[1:] == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


def test_handles_empty_input():
    assert collect_tuples(quality.evaluate_quality(documents([]))) == []
