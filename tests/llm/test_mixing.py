from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from gridtide.llm import queries
from gridtide.llm.mixing import apply_mix, named_weights, plan_mix, cyclic_weights
from tests.builders import collect_tuples
from tests.llm.corpora import (
    documents,
    read_document_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)

CYCLIC_WEIGHTS = cyclic_weights([1, 2, 3])


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining, total_weight = sum(sizes.values()) - sum(targets.values()), sum(
            weights.values()
        )
        capped_sources = [
            s
            for s, weight in weights.items()
            if remaining * weight / total_weight > 3 * sizes[s]
        ]
        if not capped_sources:
            return targets | {
                source: remaining * weight / total_weight
                for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mix(plan, rows):
    plan_rows = collect_tuples(
        plan, "doc_id", "source", "size", "source_size", "target", "copies"
    )
    assert [row[:3] for row in plan_rows] == sort_rows(
        (i, s, len(words(t))) for i, t, _, s in rows
    )
    by_source = defaultdict(list)
    for _, source, *metrics in plan_rows:
        by_source[source].append(metrics)
    targets = compute_expected_targets(
        {s: sum(row[0] for row in docs) for s, docs in by_source.items()}
    )
    for source, docs in by_source.items():
        sizes, source_sizes, actual_targets, copies = zip(*docs, strict=True)
        assert set(source_sizes) == {sum(sizes)}
        assert actual_targets == pytest.approx([targets[source]] * len(docs))
        sampled_size = sum(size * n for size, n in zip(sizes, copies, strict=True))
        assert abs(sampled_size - targets[source]) <= max(sizes) / 2 + 1e-6
        assert max(copies) <= min(3, min(copies) + 1)


def test_source_mix_meets_expected_targets(spark, data_dir):
    mix = queries.source_mix(spark, data_dir)
    assert_valid_mix(mix, read_document_rows(data_dir))
    assert mix.filter("taken != size * copies").isEmpty()


def test_plan_is_valid_and_deterministic_with_skewed_and_capped_sources(
    many_partitions,
):
    sources = ["hot"] * 30 + ["Zebra", "é", "￿", "🙂", "", None] + ["mid"] * 6
    rows = [
        (n, generate_text(n, n % 17), None, sources[n % len(sources)])
        for n in range(1500)
    ]
    rows.append((-1, None, None, "wordless"))
    plan = plan_mix(documents(rows), CYCLIC_WEIGHTS)
    assert_valid_mix(plan, rows)
    assert collect_tuples(plan) == collect_tuples(
        plan_mix(documents(rows[::-1]).repartition(5), CYCLIC_WEIGHTS)
    )


def test_sampling_respects_quality_weights():
    docs = documents(
        (n, "word", None, "web" if n < 6000 else "unwanted") for n in range(6500)
    )
    quality = lit([None, 1.0, 4.0])[(col("doc_id") % 3).cast("int")]
    plan = plan_mix(docs, named_weights({"web": 1}), quality=quality, share=400 / 6500)
    counts = Counter(
        doc_id % 3 for (doc_id,) in collect_tuples(plan.filter("copies > 0"), "doc_id")
    )
    assert (counts[0], counts[1] + counts[2]) == (0, 400) and 3 < counts[2] / counts[
        1
    ] < 5


def test_apply_mix_replicates_rows_according_to_plan():
    rows = [(i, text, None, "odd") for i, text in make_edge_case_rows()]
    rows += [(50, generate_text(5, 3000), None, "same")] * 7
    docs = documents(rows)
    plan = plan_mix(docs, CYCLIC_WEIGHTS)
    assert_valid_mix(plan, rows)
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    plan_rows = collect_tuples(plan, "doc_id", "size", "copies")
    expected = [
        (doc_id, size) for doc_id, size, copies in plan_rows for _ in range(copies)
    ]
    assert (
        sort_rows(
            (i, len(words(text))) for i, text in collect_tuples(mixed, "doc_id", "text")
        )
        == expected
    )


def test_sampling_cutoff_splits_group_of_duplicates(many_partitions):
    rows = [(None, "two words", f"tag {n}", "hot") for n in range(900)]
    docs = documents(rows).repartition(7)
    plan = plan_mix(docs, named_weights({"hot": 1}), share=1.5)
    assert Counter(collect_tuples(plan, "copies")) == {(1,): 450, (2,): 450}
    copies_by_tag = Counter(collect_tuples(apply_mix(docs, plan), "lang"))
    assert Counter(copies_by_tag.values()) == {1: 450, 2: 450}


def test_handles_empty_input():
    assert (
        collect_tuples(
            apply_mix(documents([]), plan_mix(documents([]), CYCLIC_WEIGHTS))
        )
        == []
    )
