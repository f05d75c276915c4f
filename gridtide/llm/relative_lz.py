"""Greedy relative Lempel-Ziv parsing (Kuruppu et al., 2010) of one document, inside a task."""

from collections.abc import Iterator

import numpy as np

from gridtide.llm.word_arrays import Words, window_hashes


class Parser:
    """Factorizes texts in a batch, using other texts in the same batch as reference blocks.

    A *factor* is a run of at least ``width`` words that also occurs in a reference block. Hashes
    only locate candidate start positions; match length is determined by comparing the actual words.
    """

    def __init__(self, words: Words, width: int):
        self.bounds = words.bounds
        self.codes = words.codes
        self.windows = window_hashes(words.hashes, width)
        self.width = width

    def duplicate_spans(self, text_index: int, blocks: range) -> list[tuple[int, int]]:
        """Return a text's maximal spans covered by factors, as word offsets within the batch."""
        spans: list[tuple[int, int]] = []
        for start, end in self._factors(text_index, blocks):
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end))
        return spans

    def _factors(self, text_index: int, blocks: range) -> Iterator[tuple[int, int]]:
        """Yield factors greedily from left to right, taking the longest match in any block.

        A plain greedy parse misses a match that starts inside one factor and ends shortly after
        it, so windows that cross each factor boundary are also tried, in reverse order.
        """
        text_start = self.bounds[text_index]
        text_end = self.bounds[text_index + 1]
        ref_starts, ref_ends = self._index(blocks)
        keys = self.windows[ref_starts]
        windows = self.windows[text_start : max(text_end - self.width + 1, text_start)]
        low = np.searchsorted(keys, windows)
        high = np.searchsorted(keys, windows, "right")
        candidates = text_start + np.flatnonzero(low < high)

        def get_max_match_length(start: int) -> int:
            hits = slice(low[start - text_start], high[start - text_start])
            max_lengths = np.minimum(
                ref_ends[hits] - ref_starts[hits], text_end - start
            )
            offsets = np.arange(max_lengths.max())
            ref_codes = self.codes.take(ref_starts[hits, None] + offsets, mode="clip")
            is_match = (ref_codes == self.codes[start + offsets]) & (
                offsets < max_lengths[:, None]
            )
            return int(np.logical_and.accumulate(is_match, axis=1).sum(axis=1).max())

        boundary = text_start
        while True:
            left, right = np.searchsorted(
                candidates, [boundary - self.width, boundary], "right"
            )
            for starts in (candidates[left:right][::-1], candidates[right:]):
                matches = (
                    (int(start), get_max_match_length(start)) for start in starts
                )
                if factor := next(
                    (match for match in matches if match[1] >= self.width), None
                ):
                    break
            else:
                return
            boundary = sum(factor)
            yield factor[0], boundary

    def _index(self, blocks: range) -> tuple[np.ndarray, np.ndarray]:
        """Return each reference window's start offset and its block's end, sorted by hash."""
        bounds = self.bounds[blocks.start : blocks.stop + 1]
        starts = np.arange(bounds[0], bounds[-1])
        ends = np.repeat(bounds[1:], np.diff(bounds))
        valid_indices = np.flatnonzero(starts + self.width <= ends)
        order = valid_indices[np.argsort(self.windows[starts[valid_indices]])]
        return starts[order], ends[order]
