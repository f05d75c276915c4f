"""NumPy representations of the words in a text batch, for hashing and comparing word sequences."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# An odd 64-bit multiplier (2^64 over the golden ratio), the base of the polynomial window hash.
HASH_BASE = 0x9E3779B97F4A7C15


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, including the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the byte strings between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]`` (exclusive), and the bytes of
    word ``j`` are ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = utf8_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        return (
            split_bytes(self.data, offsets)
            .take(np.arange(1, len(offsets), 2))
            .dictionary_encode()
        )

    @cached_property
    def codes(self) -> np.ndarray:
        """The dictionary code of each word, unique per distinct word within this batch."""
        return self._dictionary.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        vocab = self._dictionary.dictionary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` word hashes, indexed by start."""
    if len(hashes) < width:
        return hashes[:0]
    acc, length = hashes, 1
    for bit in f"{width:b}"[1:]:
        acc = acc[:-length] * np.uint64(pow(HASH_BASE, length, 1 << 64)) + acc[length:]
        length *= 2
        if bit == "1":
            acc = acc[:-1] * np.uint64(HASH_BASE) + hashes[length:]
            length += 1
    acc = (acc ^ (acc >> np.uint64(32))) * np.uint64(HASH_BASE)
    return acc ^ (acc >> np.uint64(29))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, indexed by start."""
    length = 1
    while length < width:
        step = min(length, width - length)
        values = np.minimum(values[:-step], values[step:])
        length += step
    return values
