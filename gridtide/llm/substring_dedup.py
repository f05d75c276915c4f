"""Cross-document substring deduplication using relative Lempel-Ziv parsing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtide.llm import execution
from gridtide.llm.block_index import find_reference_blocks
from gridtide.llm.execution import Batches
from gridtide.llm.relative_lz import Parser
from gridtide.llm.text import select_id_and_text
from gridtide.llm.word_arrays import Words

MIN_WORDS = 50

RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, spans array<array<long>>"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Each document is factorized against its reference blocks from the index, and the long factors
    are its duplicate spans. Words are compared exactly, ignoring whitespace. Matching uses the
    original input, so a passage is kept in the first document containing it, even if repeated there.

    Returns one row per input row: ``doc_id``, ``text`` (remaining text with its original
    whitespace), ``n_words`` (before removal), ``n_removed`` and ``spans`` (zero-based
    ``[start, end)`` word ranges). Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are neither deduplicated nor used as
    references. Other columns are ignored, and empty input produces an empty result.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in execution.slice_text_batches(batches):
            yield _remove_factors(batch, min_words)

    texts = select_id_and_text(docs)
    with_blocks = texts.join(find_reference_blocks(texts, min_words), "doc_id", "left")
    return execution.map_batches(with_blocks, deduplicate_batches, RESULT_SCHEMA)


def _remove_factors(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    n_docs = batch.num_rows
    words = Words(pa.concat_arrays([batch["text"], batch["blocks"].flatten()]))
    parser = Parser(words, min_words)
    n_blocks = batch["blocks"].value_lengths().fill_null(0).to_numpy()
    block_ends = n_docs + np.cumsum(n_blocks)

    texts = batch["text"].cast(pa.binary()).to_pylist()
    spans: list[list] = [[] for _ in range(n_docs)]
    for row in np.flatnonzero(n_blocks):
        doc_spans = parser.duplicate_spans(
            row, range(block_ends[row] - n_blocks[row], block_ends[row])
        )
        texts[row] = _remove_spans(words, row, doc_spans)
        spans[row] = [
            [start - words.bounds[row], end - words.bounds[row]]
            for start, end in doc_spans
        ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": np.diff(words.bounds[: n_docs + 1]),
            "n_removed": pa.array(
                [sum(b - a for a, b in doc_spans) for doc_spans in spans], pa.int64()
            ),
            "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
        }
    )


def _remove_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> bytes:
    """Return the text with each word span and its trailing whitespace removed."""
    text_start, text_end = words.byte_bounds[row : row + 2]
    offsets = [text_start]
    for start, end in spans:
        reaches_end = end == words.bounds[row + 1]
        offsets += [words.starts[start], text_end if reaches_end else words.starts[end]]
    offsets.append(text_end)
    return b"".join(
        words.data[start:end].tobytes()
        for start, end in zip(offsets[::2], offsets[1::2])
    )
