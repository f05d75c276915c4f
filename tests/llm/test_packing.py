import math
import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtide.llm import bin_completion, packing, queries
from gridtide.llm.tokenization import Tokenizer
from tests.builders import collect_tuples
from tests.llm.corpora import (
    documents,
    read_document_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_tokens import BYTE, crc32, encode_with_reference


def split_into_chunks(text, capacity):
    ids = [*encode_with_reference(BYTE, text), 0]
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    return [(max(end - capacity, 0), ids[max(end - capacity, 0) : end]) for end in ends]


def find_min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    length, *rest = lengths
    candidates = {
        (*loads[:n], load + length, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    }
    return min(
        find_min_bin_count(rest, capacity, c) for c in candidates if max(c) <= capacity
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=9))
def test_pack_is_optimal_with_large_step_budget(lengths):
    bins = bin_completion.pack(lengths, 30, max_steps=10**7)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert len(bins) == find_min_bin_count(lengths, 30)


def test_pack_improves_on_best_fit_and_falls_back_without_step_budget():
    lengths = [5, 4, 4, 3, 2, 2] * 50
    assert len(bin_completion.pack(lengths, 10, max_steps=0)) > 100
    assert len(bin_completion.pack([5, 4, 4, 3, 2, 2], 10, max_steps=100)) == 2
    lengths = [random.Random(n).randrange(300, 900) for n in range(3000)]
    best_fit = bin_completion.best_fit_decreasing(lengths, 2048)
    assert len(bin_completion.pack(lengths, 2048, max_steps=60_000)) < len(best_fit)


def test_sequence_packing_query_produces_complete_and_compact_layout(spark, data_dir):
    layout_df = queries.sequence_packing(spark, data_dir)
    assert collect_tuples(
        layout_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(
        (doc_id, piece, start, len(ids), crc32(ids))
        for doc_id, text, *_ in read_document_rows(data_dir)
        for piece, (start, ids) in enumerate(split_into_chunks(text, 2048))
    )
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        layout_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= math.ceil(
        1.01 * sum(sequence_lengths.values()) / 2048
    )


def test_packing_round_trips_edge_case_rows_across_chunks(spark):
    rows = make_edge_case_rows() + [
        (None, generate_text(n, n % 40)) for n in range(300)
    ]
    pieces_df = packing.tokenize_and_split(
        documents(rows), Tokenizer.load(spark, BYTE), 0, 128
    )
    sequences_df = packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 128, pieces_per_chunk=100)
    )
    actual = []
    for doc_ids, lengths, ids in sequences_df.select(
        "doc_ids", "lengths", "ids"
    ).collect():
        assert len(ids) == 4 * sum(lengths) <= 4 * 128
        parts = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1])
        actual += zip(doc_ids, (part.tolist() for part in parts), strict=True)
    assert sort_rows(actual) == sort_rows(
        (i, ids) for i, t in rows for _, ids in split_into_chunks(t, 128)
    )


def test_handles_empty_input(spark):
    pieces_df = packing.tokenize_and_split(
        documents([]), Tokenizer.load(spark, BYTE), 0, 128
    )
    assert collect_tuples(packing.pack_pieces(pieces_df, 128)) == []
