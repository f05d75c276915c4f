from collections import Counter

import corpus_pipeline
from gridtide.llm import execution
from tests.builders import collect_tuples
from tests.llm.corpora import (
    documents,
    replace_random_words,
    read_document_rows,
    make_edge_case_rows,
    generate_text,
    words,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (100 + n, generate_text(n, 200), "en", "large" if n > 9 else "small")
        for n in range(60)
    ]
    injected_rows = [
        (200, " | ".join(words(generate_text("table", 90))), "en", "large"),
        (201, clean_rows[0][1], "en", "small"),
        (202, replace_random_words(clean_rows[1][1], 2, 0), "en", "small"),
    ]
    docs, id_counts_by_stage = documents(clean_rows + injected_rows), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == documents([]).columns
        docs = execution.materialize(stage(spark, docs, ""), name)
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs, "doc_id"))
        )

    filtered, exact_deduped, near_deduped, mixed, packed = id_counts_by_stage
    assert filtered == Counter([*range(100, 160), 201, 202])
    assert (filtered - exact_deduped, exact_deduped - near_deduped) == (
        Counter([100]),
        Counter([202]),
    )
    assert (
        mixed.keys() < near_deduped.keys() and mixed.total() == 60 and mixed[201] == 3
    )
    assert packed == mixed


def test_pipeline_output_is_deterministic(spark, data_dir):
    packed = collect_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "ids"
    )
    assert (
        len({doc_id for doc_id, *_ in packed}) > len(read_document_rows(data_dir)) / 3
    )
    assert packed == collect_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "ids"
    )


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    for name, rows in {"odd": make_edge_case_rows(), "empty": []}.items():
        documents(rows).write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / name)).filter("piece = 0")
        assert collect_tuples(packed, "doc_id") == ([(3,), (8,), (10,)] if rows else [])
