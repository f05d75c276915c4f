"""Pack documents into fixed-size training sequences, splitting them only when necessary."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from gridtide.llm import bin_completion, execution
from gridtide.llm.execution import Batches
from gridtide.llm.text import select_id_and_text
from gridtide.llm.tokenization import Tokenizer, with_end_id
from gridtide.llm.word_arrays import split_bytes

PIECE_SCHEMA = (
    "doc_id long, row_id long, piece int, start long, length long, ids binary"
)
PLACEMENT_FIELDS = [
    StructField("sequence_id", LongType()),
    StructField("offset", LongType()),
]

PIECES_PER_CHUNK = 8192
SEARCH_STEPS_PER_PIECE = 20


def tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split documents longer than ``capacity``.

    A long document's first piece holds the remainder, and each later one fills a sequence. Returns
    ``doc_id``, ``row_id``, ``piece`` (0-based), ``start`` (within the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers).

    Null or empty text produces only ``end_id``. Every row is a separate document, even if its id is
    null or duplicated (e.g. after mixing); ``row_id`` distinguishes such rows. Other columns are
    ignored.
    """

    def split_documents(batches: Batches) -> Batches:
        for batch in execution.slice_text_batches(batches):
            ids, bounds = with_end_id(tokenizer.encode(batch["text"]), end_id)
            n_pieces = -(-np.diff(bounds) // capacity)
            row = np.repeat(np.arange(batch.num_rows), n_pieces)
            piece = np.arange(len(row)) - (np.cumsum(n_pieces) - n_pieces)[row]
            piece_bounds = np.append(
                0, bounds[row + 1] - (n_pieces[row] - 1 - piece) * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "row_id": batch["row_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece_bounds[:-1] - bounds[row],
                    "length": np.diff(piece_bounds),
                    "ids": split_bytes(ids.astype("<u4"), 4 * piece_bounds).cast(
                        pa.binary()
                    ),
                }
            )

    texts = select_id_and_text(docs).withColumn("row_id", monotonically_increasing_id())
    return execution.map_batches(texts, split_documents, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_chunk: int = PIECES_PER_CHUNK,
    steps_per_piece: int = SEARCH_STEPS_PER_PIECE,
) -> DataFrame:
    """Bin-pack pieces into sequences, adding a ``sequence_id`` and contiguous ``offset`` to each.

    Requires ``row_id``, ``piece`` and ``length``. Other columns are passed through, and any
    existing placement is overwritten. Pieces are hash-partitioned into chunks, so each chunk has
    the corpus's length distribution. A chunk is packed by bin completion, starting from the
    best-fit solution; ``steps_per_piece`` only limits the search for a better one. Empty input
    returns no rows.
    """
    pieces = execution.materialize(
        pieces.drop(*[field.name for field in PLACEMENT_FIELDS]), "pieces"
    )
    n_chunks = max(math.ceil(pieces.count() / pieces_per_chunk), 1)
    chunks = (
        pieces.withColumn("_chunk", pmod(xxhash64("row_id", "piece"), lit(n_chunks)))
        .repartitionById(n_chunks, col("_chunk").cast("int"))
        .sortWithinPartitions("_chunk", "row_id", "piece")
    )

    def pack_batches(batches: Batches) -> Batches:
        for chunk in execution.group_batches_by_key(batches, "_chunk"):
            bins, offsets = _pack_chunk(
                chunk["length"].to_pylist(), capacity, steps_per_piece
            )
            base_id = chunk["_chunk"][0].as_py() << 32
            packed = chunk.drop_columns("_chunk").append_column(
                "sequence_id", base_id + bins
            )
            yield packed.append_column("offset", offsets)

    return execution.map_batches(
        chunks,
        pack_batches,
        StructType([*chunks.drop("_chunk").schema, *PLACEMENT_FIELDS]),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            token_ids.alias("ids"),
        )
    )


def _pack_chunk(
    lengths: list[int], capacity: int, steps_per_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin index and its offset within that bin."""
    if min(lengths) < 1 or max(lengths) > capacity:
        raise ValueError(f"Pieces must be 1 to {capacity} tokens long.")
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    packed_bins = bin_completion.pack(
        lengths, capacity, steps_per_piece * max(len(lengths), 1000)
    )
    for bin_index, piece_lengths in enumerate(packed_bins):
        offset = 0
        for length in piece_lengths:
            row = rows_by_length[length].pop()
            bins[row], offsets[row] = bin_index, offset
            offset += length
    return bins, offsets
