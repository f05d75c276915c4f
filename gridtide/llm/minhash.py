"""Shingle sets and their MinHash signatures, computed for a batch of texts inside a task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridtide.llm.word_arrays import Words, utf8_bytes, window_hashes

MATRIX_CELLS = 1 << 22
SHINGLES_PER_PASS = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters.

    Texts are similar if their shingle sets have a Jaccard similarity of at least ``min_percent``.
    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased. With the defaults, the false
    negative rate is below one in a million for a pair exactly at the threshold, and below one in a
    billion at 80% similarity.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 40
    rows_per_band: int = 4
    signature_risk: float = 2e-7
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.rows_per_band

    def min_agreement(self) -> int:
        """Return the match threshold whose false negative rate is at most ``signature_risk``."""
        n = self.n_hashes
        p = self.min_percent / 100
        cdf = 0.0
        for n_matches in range(n):
            cdf += math.comb(n, n_matches) * p**n_matches * (1 - p) ** (n - n_matches)
            if cdf > self.signature_risk:
                return n_matches
        return n

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` is a single shingle.
        """
        words = Words(pc.ascii_lower(texts))
        shingles = window_hashes(words.hashes, self.shingle_words)

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if end - start < self.shingle_words:
                return window_hashes(words.hashes[start:end], max(end - start, 1))
            sorted_hashes = np.sort(shingles[start : end - self.shingle_words + 1])
            return sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]

        bounds = words.bounds.tolist()
        return list(map(build_shingle_set, bounds[:-1], bounds[1:]))

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute the minimum of each non-empty set under each hash function.

        The functions are the universal family ``a * x + b`` modulo 2^32, with odd ``a``.
        """
        seeds = [
            xxhash.xxh3_64_intdigest(b"%d" % k, self.seed) for k in range(self.n_hashes)
        ]
        coefficients = [
            (np.uint32(bits >> 32 | 1), np.uint32(bits & 0xFFFFFFFF)) for bits in seeds
        ]
        keys = np.concatenate(sets).astype(np.uint32)
        set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
        min_hashes = np.full((len(sets), self.n_hashes), 0xFFFFFFFF, np.uint32)
        # Apply all hash functions to one chunk of keys while it is still in the CPU cache.
        for pos in range(0, len(keys), SHINGLES_PER_PASS):
            chunk = keys[pos : pos + SHINGLES_PER_PASS]
            rows, starts = np.unique(
                set_ids[pos : pos + SHINGLES_PER_PASS], return_index=True
            )
            chunk_minima = [
                np.minimum.reduceat(chunk * a + b, starts) for a, b in coefficients
            ]
            min_hashes[rows] = np.minimum(
                min_hashes[rows], np.column_stack(chunk_minima)
            )
        return min_hashes

    def similar_texts(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of pairs whose exact Jaccard similarity meets the threshold."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(sets, sizes)
        return 100 * intersections >= self.min_percent * (
            sizes[:, None] + sizes - intersections
        )


def short_signatures(minima: np.ndarray) -> np.ndarray:
    """Reduce each minimum to a byte. Equal minima stay equal, so matches are never undercounted."""
    return (minima ^ (minima >> 8)).astype(np.uint8)


def count_signature_matches(signatures: pa.Array) -> np.ndarray:
    """Count the matching positions for each pair of ``short_signatures``."""
    rows = utf8_bytes(signatures)[0].reshape(len(signatures), -1)
    return np.array([(rows == row).sum(axis=1) for row in rows])


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    The matrix only includes shingles that occur in more than one set.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    is_shared = np.append(equals_next, False) | np.append(False, equals_next)
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(np.append(True, ~equals_next)[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    block_width = MATRIX_CELLS // len(sets)
    for block_start in range(0, n_columns, block_width):
        start, end = np.searchsorted(columns, [block_start, block_start + block_width])
        incidence = np.zeros(
            (len(sets), min(block_width, n_columns - block_start)), np.float32
        )
        incidence[rows[start:end], columns[start:end] - block_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
