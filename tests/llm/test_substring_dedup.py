import hashlib
import random

import pyarrow as pa
import pytest

from gridtide.llm import queries
from gridtide.llm.relative_lz import Parser
from gridtide.llm.substring_dedup import remove_repeated_passages
from gridtide.llm.word_arrays import Words
from tests.builders import collect_tuples
from tests.llm.corpora import (
    documents,
    replace_random_words,
    read_document_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)


def deduplicate_brute_force(rows, width=50):
    """Return each document's ID, word count, removed word count and remaining words."""
    tokenized_docs = [(doc_id, words(text)) for doc_id, text, *_ in rows]
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(row for row in tokenized_docs if row[0] is not None):
        for i in range(len(tokens) - width + 1):
            first_doc_by_ngram.setdefault(tuple(tokens[i : i + width]), doc_id)
    results = []
    for doc_id, tokens in tokenized_docs:
        starts = range(len(tokens) - width + 1) if doc_id is not None else []
        duplicate_starts = [
            i
            for i in starts
            if first_doc_by_ngram[tuple(tokens[i : i + width])] < doc_id
        ]
        removed_positions = {i + k for i in duplicate_starts for k in range(width)}
        remaining_words = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
        results.append((doc_id, len(tokens), len(removed_positions), remaining_words))
    return sort_rows(results)


def run_substring_dedup(rows, width=50):
    result_df = remove_repeated_passages(documents(rows), width)
    result_rows = collect_tuples(result_df, "doc_id", "n_words", "n_removed", "text")
    return sort_rows((*counts, words(text)) for *counts, text in result_rows)


def test_substring_dedup_query_matches_brute_force(spark, data_dir):
    assert collect_tuples(queries.substring_dedup(spark, data_dir)) == [
        (*counts, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *counts, remaining_words in deduplicate_brute_force(
            read_document_rows(data_dir)
        )
    ]


def test_deduplicates_exact_copies_edited_copies_and_shared_excerpts(many_partitions):
    rng = random.Random(6)
    passage = words(generate_text("passage", 400))
    base = generate_text("base", 900)
    texts = [replace_random_words(base, rng.randrange(25), n) for n in range(40)] + [
        base,
        base.upper(),
    ] * 3
    for n in range(300):
        start = rng.randrange(350)
        excerpt = passage[start : start + rng.choice([49, 50, 51, 80, 200])]
        texts.append(
            "\n".join([generate_text(n, n % 60), *excerpt, generate_text(-n, n % 7)])
        )
    rng.shuffle(texts)
    assert run_substring_dedup(enumerate(texts)) == deduplicate_brute_force(
        enumerate(texts)
    )


@pytest.mark.parametrize("width", [1, 12])
def test_handles_overlapping_matches_with_two_word_vocabulary(width):
    rng = random.Random(width)
    rows = [
        (n // 2, " ".join(rng.choices("ab", k=rng.randrange(400)))) for n in range(60)
    ]
    assert run_substring_dedup(rows, width) == deduplicate_brute_force(rows, width)


def test_handles_edge_case_rows():
    rows = [
        *make_edge_case_rows(),
        (20, "la " * 30_000),
        (21, generate_text(2, 70)),
        (22, generate_text("long", 29_000)),
    ]
    assert run_substring_dedup(rows) == deduplicate_brute_force(rows)


def test_preserves_whitespace_in_remaining_text():
    rows = [(1, "a b c"), (2, " x\ty\n\na  b\nc z\n")]
    assert collect_tuples(
        remove_repeated_passages(documents(rows), 3), "doc_id", "text", "spans"
    ) == [
        (1, "a b c", []),
        (2, " x\ty\n\nz\n", [[2, 5]]),
    ]


def test_finds_duplicates_across_factor_boundaries_but_not_across_blocks():
    batch = Words(pa.array(["a b c d e f g h", "a b c d", "c d e", "f g", "h"]))
    assert Parser(batch, width=3).duplicate_spans(0, range(1, 5)) == [(0, 5)]


def test_handles_empty_input():
    assert run_substring_dedup([]) == []
