import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from gridtide.llm import linking, queries
from gridtide.llm.components import connected_components
from gridtide.llm.minhash import MinHash
from gridtide.llm.near_dedup import drop_near_copies, find_near_duplicates
from tests.builders import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    read_document_rows,
    make_edge_case_rows,
    generate_text,
    words,
)


def shingles(text):
    tokens = [word.encode().lower() for word in words(text)]
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def deduplicate_brute_force(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}

    def is_similar(a, b):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        return n_common and 100 * n_common >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        )

    component_ids = find_connected_components(
        shingle_sets,
        (pair for pair in itertools.combinations(shingle_sets, 2) if is_similar(*pair)),
    )
    return sorted(
        (i, len(shingle_sets[i]), component_ids[i], i == component_ids[i])
        for i in shingle_sets
    )


def test_near_dedup_query_matches_brute_force(spark, data_dir):
    assert collect_tuples(
        queries.near_dedup(spark, data_dir)
    ) == deduplicate_brute_force(read_document_rows(data_dir))


def test_handles_threshold_boundary_transitive_matches_casing_and_short_texts():
    base_words = words(generate_text("base", 104))
    chain_words = words(generate_text("chain", 400))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(base_words[:n]) for n in (104, 79, 60)),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 280, 14)),
        *("ONE", "two WORDS", "été", "ÉTÉ", "la " * 9, "la " * 9000),
        *(
            generate_text("long", 30_000),
            replace_random_words(generate_text("long", 30_000), 500, 1),
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_tuples(
        find_near_duplicates(documents(rows))
    ) == deduplicate_brute_force(rows)


@pytest.mark.parametrize("limit", [0, 2])
def test_finds_all_duplicates_with_large_clusters_and_common_passage(
    many_partitions, monkeypatch, limit
):
    monkeypatch.setattr(linking, "MAX_UNPRUNED_BLOCKS", limit)
    rng = random.Random(3)
    base = generate_text("base", 150)
    passage = generate_text("passage", 70)
    variant = replace_random_words(base, 7, "cousin")
    texts = [replace_random_words(base, rng.randrange(9), n) for n in range(400)]
    texts += [replace_random_words(variant, rng.randrange(2), -n) for n in range(150)]
    texts_with_passage = [
        f"{passage} {generate_text(n, rng.randrange(8, 60))}" for n in range(500)
    ]
    texts += texts_with_passage + [
        replace_random_words(text, 1, text) for text in texts_with_passage[:40]
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_tuples(
        find_near_duplicates(documents(rows))
    ) == deduplicate_brute_force(rows)


def test_handles_null_and_duplicate_ids():
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_a),
        (2, f"{text_b} more"),
        (9, text_a),
    ]
    assert collect_tuples(
        find_near_duplicates(documents(rows)), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (2, 2, True),
        *[(5, 2, False)] * 3,
        (9, 2, False),
    ]


def test_drop_near_copies_preserves_all_columns():
    docs_df = documents([*make_edge_case_rows(), (99, f"{generate_text(1, 80)} more")])
    assert collect_tuples(drop_near_copies(docs_df)) == collect_tuples(
        documents(make_edge_case_rows())
    )


def test_handles_empty_input():
    assert collect_tuples(find_near_duplicates(documents([]))) == []


def test_minhash_agreement_matches_binomial_mean_and_variance():
    minhash, agreements = MinHash(), []
    for seed in range(400):
        tokens = words(generate_text(seed, 104))
        pair = pa.array([" ".join(tokens), " ".join(tokens[:79])])
        agreements.append(np.equal(*minhash.minima(minhash.shingle_sets(pair))).sum())
    assert np.mean(agreements) == pytest.approx(0.75 * minhash.n_hashes, rel=0.01)
    assert np.var(agreements) == pytest.approx(0.75 * 0.25 * minhash.n_hashes, rel=0.25)
    assert min(agreements) > minhash.min_agreement()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [*itertools.pairwise(path), *((900, n) for n in range(300, 600)), (7, 7)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_tuples(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
