import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gridtide.llm import queries
from gridtide.llm.exact_dedup import DigestIndex, drop_copies, mark_duplicates
from tests.builders import collect_tuples
from tests.llm.corpora import (
    documents,
    read_document_rows,
    make_edge_case_rows,
    get_physical_plan,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex.open(spark, str(tmp_path / "index"), n_buckets=4)


def test_keeps_max_doc_id_per_text(spark, data_dir):
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in read_document_rows(data_dir):
        ids_by_digest[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    assert collect_tuples(queries.exact_dedup(spark, data_dir)) == sorted(
        (doc_id, max(group), len(group), doc_id == max(group), sha256)
        for sha256, group in ids_by_digest.items()
        for doc_id in group
    )


def test_handles_nulls_and_duplicate_rows(index):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (4, "a"),
        (None, "a"),
        (4, "A"),
        (None, "b"),
    ]
    assert collect_tuples(mark_duplicates(documents(rows), index), *RESULT_COLUMNS) == [
        (None, None, 1, True),
        (None, 4, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (4, 4, 3, False),
        (4, 4, 3, True),
    ]


def test_incremental_dedup_prefers_indexed_docs_and_is_idempotent(
    spark, index, tmp_path
):
    mark_duplicates(documents([(1, "old"), (2, "old")]), index)
    spark.sql(f"DROP TABLE {index.table}")
    reopened = DigestIndex.open(spark, str(tmp_path / "index"), n_buckets=99)
    for _ in range(2):
        marked = mark_duplicates(
            documents([(7, "old"), (8, "new"), (9, "new")]), reopened
        )
        assert collect_tuples(marked, *RESULT_COLUMNS) == [
            (7, 2, 1, False),
            (8, 9, 2, False),
            (9, 9, 2, True),
        ]
    assert (reopened.n_buckets, collect_tuples(reopened.read(), "keep_id")) == (
        4,
        [(2,), (9,)],
    )


def test_index_uses_sorted_buckets_and_sort_merge_join_without_udfs(
    index, tmp_path, capsys
):
    marked = mark_duplicates(documents((n, str(n)) for n in range(200)), index)
    file_digests = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(file_digests) == 4 and all(
        digests == sorted(digests) for digests in file_digests
    )
    plan = get_physical_plan(marked, capsys)
    assert "Bucketed: true" in plan and "SortMergeJoin" in plan and "Arrow" not in plan


def test_drop_copies_keeps_one_row_per_text_and_preserves_columns(index):
    docs = documents(make_edge_case_rows())
    deduped = drop_copies(docs, index)
    assert deduped.columns == docs.columns
    assert [text for (text,) in collect_tuples(deduped, "text")] == sorted(
        {t or "" for _, t in make_edge_case_rows()}
    )


def test_handles_empty_input(index):
    assert collect_tuples(drop_copies(documents([]), index)) == []
