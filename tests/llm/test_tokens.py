"""Test the word cache, token count cache and token store against the reference tokenizers."""

import itertools
import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow import orc

from gridtide.llm import execution, queries
from gridtide.llm.token_counts import read_cached_counts, count_tokens
from gridtide.llm.token_store import read_token_store, write_token_store
from gridtide.llm.tokenization import Tokenizer, CachedWordEncoder
from tests.builders import collect_tuples
from tests.llm.corpora import (
    documents,
    read_document_rows,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

WORD = queries.WORD_TOKENIZER
BYTE = queries.BYTE_TOKENIZER
PIECE = "piece_bpe_32k.model"
FRAGMENTS = [
    *(" ", "  ", "\n", "\n\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", " ", "　"),
    *(
        "a",
        "Z",
        "'s",
        "'",
        "t",
        ",",
        ".",
        "...",
        "1",
        "é",
        "́",
        "Σ",
        "я",
        "漢",
        "—",
        "🙂",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|", "|>"),
]


@cache
def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECE:
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_with_reference(name, text):
    return library(name)(text or "")


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module", params=[WORD, BYTE])
def wordwise(spark, request):
    return request.param, Tokenizer.load(spark, request.param)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
@example(["\n\n<|endoftext|>", "a\n\n", "b"])
def test_per_word_encoding_matches_full_text_encoding(wordwise, texts):
    name, tokenizer = wordwise
    assert tokenizer.splits_at_words
    actual = tokenizer.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert actual.to_pylist() == [encode_with_reference(name, text) for text in texts]


def test_word_cache_stays_bounded_and_encodes_frequent_word_once():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    encoder = CachedWordEncoder(encode, max_bytes=10_000)
    for seed in range(40):
        text = f"often {generate_text(seed, 50)}"
        assert encoder(pa.array([text])).to_pylist() == [list(text.encode())]
        assert encoder.words.nbytes + encoder.ids.nbytes <= 10_000
    assert cache_misses.count(b"often") == 1


def test_token_counts_query_matches_reference(spark, data_dir):
    counts = [
        (i, text or "", len(encode_with_reference(WORD, text)))
        for i, text, *_ in read_document_rows(data_dir)
    ]
    assert collect_tuples(queries.token_counts(spark, data_dir)) == sorted(
        (doc_id, len(text.encode()), n, n > 2048) for doc_id, text, n in counts
    )


@pytest.mark.parametrize("name", [WORD, BYTE, PIECE])
def test_count_tokens_handles_edge_case_rows(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 0)
    counts_df = count_tokens(
        documents(make_edge_case_rows()), Tokenizer.load(spark, name), str(tmp_path)
    )
    assert collect_tuples(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), len(encode_with_reference(name, text)))
        for doc_id, text in make_edge_case_rows()
    )


def test_count_cache_adds_only_distinct_misses_per_tokenizer(spark, tmp_path):
    def count_and_get_cache_size(name, *texts):
        tokenizer = Tokenizer.load(spark, name)
        counts_df = count_tokens(documents(enumerate(texts)), tokenizer, str(tmp_path))
        assert [n for *_, n in collect_tuples(counts_df)] == [
            len(encode_with_reference(name, t)) for t in texts
        ]
        return read_cached_counts(spark, tokenizer, str(tmp_path)).count()

    assert count_and_get_cache_size(WORD) == 0
    assert count_and_get_cache_size(WORD, "a b", "a b", " a\n\nb", "c") == 2
    assert count_and_get_cache_size(WORD, "c", "d e") == 3
    assert count_and_get_cache_size(BYTE, "a b", " a\n\nb") == 2


def test_token_store_orders_documents_by_id(spark, data_dir):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(read_document_rows(data_dir)):
        ids = [*encode_with_reference(WORD, text), 1]
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert collect_tuples(queries.token_files(spark, data_dir)) == expected


def test_token_store_round_trips_edge_case_rows_across_part_files(
    spark, tmp_path, many_partitions, capsys
):
    rows = make_edge_case_rows() + [
        (1000 - n, generate_text(n, 20)) for n in range(300)
    ]
    write_token_store(documents(rows), Tokenizer.load(spark, BYTE), 7, str(tmp_path))
    stored_df = read_token_store(spark, str(tmp_path))
    starts, doc_ids, ids = zip(
        *collect_tuples(stored_df, "start", "doc_id", "ids"), strict=True
    )
    assert list(starts) == [0, *itertools.accumulate(map(len, ids[:-1]))]
    assert list(doc_ids) == [doc_id for doc_id, _ in sort_rows(rows)]
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        (i, [*encode_with_reference(BYTE, t), 7]) for i, t in rows
    )

    files = [orc.ORCFile(path) for path in tmp_path.glob("ids/*.orc")]
    assert len(files) > 1
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }
    assert "EqualTo(doc_id,990)" in get_physical_plan(
        stored_df.filter("doc_id = 990"), capsys
    )


def test_stripes_have_run_length_encoded_ids_and_a_bloom_filter(spark, tmp_path):
    docs_df = documents((n, generate_text(n, 3)) for n in range(4000))
    write_token_store(
        docs_df, Tokenizer.load(spark, BYTE), 7, str(tmp_path), stripe_bytes=1024
    )
    path = max(tmp_path.glob("ids/*.orc"), key=os.path.getsize)
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[1])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )


def test_token_store_handles_empty_input(spark, tmp_path):
    write_token_store(documents([]), Tokenizer.load(spark, WORD), 1, str(tmp_path))
    assert collect_tuples(read_token_store(spark, str(tmp_path))) == []
