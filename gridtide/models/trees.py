"""Regression trees over binned features, and the NumPy routines run on each partition."""

import gc
import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

N_BINS = 32

# Maximum number of bin combinations for features that share a joint histogram.
MAX_CELLS = N_BINS**2

# Evaluating a tree takes hundreds of array operations, so overhead dominates on smaller batches.
MIN_ROWS_PER_HISTOGRAM_BATCH = 60_000


class Block(NamedTuple):
    """A columnar batch of examples. ``bins`` is a uint8 array of shape (n_features, n_rows)."""

    bins: np.ndarray
    weights: np.ndarray
    residuals: np.ndarray


class Tree(NamedTuple):
    """A regression tree stored as a sequence of splits, with one entry in ``values`` per leaf.

    All rows start in leaf 0. The ``n``-th split, ``(leaf, feature, bin, upper)``, moves rows from
    ``leaf`` to leaf ``n``: those above ``bin`` if ``upper`` is true, otherwise those at or below it.
    """

    splits: list[tuple[int, int, int, bool]]
    values: list[float]

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        leaf_type = np.min_scalar_type(len(self.splits)).type
        splits_by_leaf = defaultdict(list)
        for new_leaf, (leaf, feature, threshold, upper) in enumerate(
            self.splits, start=1
        ):
            splits_by_leaf[leaf].append(
                (leaf_type(new_leaf), feature, np.uint8(threshold), upper)
            )
        return np.broadcast_to(
            _route_to_leaves(leaf_type(0), splits_by_leaf, bins), bins.shape[1]
        )

    def moved(self, bins: np.ndarray, first_leaf: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of rows in leaves >= ``first_leaf``, and their leaf offsets from it."""
        leaves = self.leaves(bins)
        row_indexes = np.flatnonzero(leaves >= first_leaf)
        return row_indexes, _take(leaves, row_indexes) - first_leaf

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return _take(np.array(self.values), self.leaves(bins))


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble. ``edges`` holds the upper bin edges of each feature."""

    edges: list[list[float]]
    trees: list[Tree]

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match MLlib's ensemble API."""
        return len(self.trees)

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        """Sum the tree predictions for each row of a feature matrix."""
        bins = assign_bins(vectors, self.edges)
        return sum(tree.predict(bins) for tree in self.trees)

    def to_json(self) -> str:
        """Serialize the ensemble to JSON without loss of precision."""
        return json.dumps({"edges": self.edges, "trees": self.trees})

    @classmethod
    def from_json(cls, text: str) -> "Ensemble":
        """Deserialize an ensemble from the output of ``to_json``."""
        payload = json.loads(text)
        return cls(payload["edges"], [Tree(*tree) for tree in payload["trees"]])


def bin_edges(values: np.ndarray) -> list[float]:
    """Return midpoints between distinct values, selected by quantile if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < N_BINS:
        return midpoints.tolist()
    cdf = np.cumsum(counts[:-1]) / len(values)
    quantiles = np.arange(1, N_BINS) / N_BINS
    return midpoints[
        np.unique(np.abs(cdf - quantiles[:, None]).argmin(axis=1))
    ].tolist()


def assign_bins(vectors: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Convert an (n_rows, n_features) matrix to bin indexes of shape (n_features, n_rows)."""
    bins = np.empty(vectors.T.shape, np.uint8)
    for feature_bins, feature_edges, values in zip(
        bins, edges, np.ascontiguousarray(vectors.T), strict=True
    ):
        # With so few edges, comparing against all of them is several times faster than searching.
        at_or_below = values <= np.reshape(feature_edges, (-1, 1))
        feature_bins[:] = len(feature_edges) - at_or_below.view(np.uint8).sum(
            axis=0, dtype=np.uint8
        )
    return bins


def after(trees: Iterable[Tree], block: Block) -> Block:
    """Return a new block with the predictions of ``trees`` subtracted from its residuals."""
    residuals = block.residuals
    for tree in trees:
        residuals = residuals - tree.predict(block.bins)
    return block._replace(residuals=residuals)


def squared_errors(trees: Sequence[Tree], block: Block) -> np.ndarray:
    """Return the block's weighted sum of squared residuals after each tree."""
    totals = []
    for tree in trees:
        block = after([tree], block)
        totals.append((block.weights * block.residuals**2).sum())
    return np.array(totals)


def input_groups(sizes: Sequence[int]) -> list[list[int]]:
    """Pack features into groups that share a joint histogram, given each one's number of bins."""
    groups = []
    for feature in sorted(range(len(sizes)), key=lambda feature: -sizes[feature]):
        for group in groups:
            if (
                math.prod(sizes[member] for member in group) * sizes[feature]
                <= MAX_CELLS
            ):
                group.append(feature)
                break
        else:
            groups.append([feature])
    return groups


def histograms(
    tree: Tree,
    first_leaf: int,
    sizes: Sequence[int],
    pending: Sequence[Tree],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Aggregate count, weight and weighted residual by leaf (>= ``first_leaf``), feature and bin.

    The ``pending`` trees are first applied to the residuals, for the aggregated rows only.
    Accumulation dominates the runtime, so features are grouped into joint histograms and the two
    sums are packed into the real and imaginary parts of one complex number.
    """
    _exempt_modules_from_gc()
    n_leaves = len(tree.splits) + 1 - first_leaf
    groups = input_groups(sizes)
    counts = [
        np.zeros([n_leaves, *(sizes[feature] for feature in group)], int)
        for group in groups
    ]
    sums = [np.zeros(group_counts.shape, complex) for group_counts in counts]
    for leaves, block in _histogram_batches(tree, first_leaf, blocks):
        bins, weights, residuals = after(pending, block)
        packed_stats = weights.astype(complex)
        packed_stats.imag = weights * residuals
        for group, group_counts, group_sums in zip(groups, counts, sums, strict=True):
            cells = _flat_indexes(
                [leaves, *(bins[feature] for feature in group)], group_counts.shape
            )
            group_counts += np.bincount(cells, minlength=group_counts.size).reshape(
                group_counts.shape
            )
            np.add.at(group_sums.ravel(), cells, packed_stats)

    counts, sums = (
        _marginalize_histograms(joint_hists, groups, sizes)
        for joint_hists in (counts, sums)
    )
    yield np.stack([counts, sums.real, sums.imag], axis=1)


def value_changes(
    tree: Tree, first_leaf: int, sizes: Sequence[int], blocks: Iterable[Block]
) -> Iterator[np.ndarray]:
    """Sum weighted prediction deltas by feature and bin for rows in leaves >= ``first_leaf``.

    Those leaves form the tree's last level. This needs only one sum and no residuals.
    """
    _exempt_modules_from_gc()
    parents = [leaf for leaf, *_ in tree.splits[first_leaf - 1 :]]
    deltas = tree.values[first_leaf:] - np.take(tree.values, parents)
    groups = input_groups(sizes)
    sums = [np.zeros([1, *(sizes[feature] for feature in group)]) for group in groups]
    for block in blocks:
        row_indexes, leaves = tree.moved(block.bins, first_leaf)
        bins, weighted_deltas = _take(block.bins, row_indexes), _take(
            block.weights, row_indexes
        ) * deltas.take(leaves)
        for group, group_sums in zip(groups, sums, strict=True):
            cells = _flat_indexes(
                [bins[feature] for feature in group], group_sums.shape[1:]
            )
            group_sums += np.bincount(cells, weighted_deltas, group_sums.size).reshape(
                group_sums.shape
            )
    yield _marginalize_histograms(sums, groups, sizes)[0]


def _histogram_batches(
    tree: Tree, first_leaf: int, blocks: Iterable[Block]
) -> Iterator[tuple[np.ndarray, Block]]:
    """Yield the leaf offsets and rows selected by ``Tree.moved``, batched across blocks."""

    def concat_chunks(
        chunks: Sequence[Sequence[np.ndarray]],
    ) -> tuple[np.ndarray, Block]:
        leaves, *arrays = (np.concatenate(parts, axis=-1) for parts in zip(*chunks))
        return leaves, Block(*arrays)

    buffer, n_buffered = [], 0
    for block in blocks:
        if not tree.splits:
            yield np.zeros(len(block.weights), np.uint8), block
            continue
        row_indexes, leaves = tree.moved(block.bins, first_leaf)
        buffer.append([leaves, *(_take(array, row_indexes) for array in block)])
        n_buffered += len(row_indexes)
        if n_buffered >= MIN_ROWS_PER_HISTOGRAM_BATCH:
            yield concat_chunks(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield concat_chunks(buffer)


def _route_to_leaves(
    leaf: np.integer, splits_by_leaf: dict[int, list], bins: np.ndarray
) -> np.ndarray:
    """Return each row's final leaf index when traversal starts at ``leaf``.

    Branchless selection with byte arithmetic is several times faster than ``np.where``.
    """
    leaves = leaf
    for new_leaf, feature, threshold, upper in reversed(splits_by_leaf[leaf]):
        selected = _route_to_leaves(new_leaf, splits_by_leaf, bins)
        selected ^= leaves
        selected *= (
            bins[feature] > threshold if upper else bins[feature] <= threshold
        ).view(np.uint8)
        selected ^= leaves
        leaves = selected
    return leaves


def _take(array: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Gather in-range indexes along the last axis; wrap mode is twice as fast as bounds checks."""
    return array.take(indexes, axis=-1, mode="wrap")


def _flat_indexes(indexes: Sequence[np.ndarray], shape: Sequence[int]) -> np.ndarray:
    """Compute ``np.ravel_multi_index`` without bounds checks, using the smallest integer dtype."""
    flat = indexes[0].astype(np.min_scalar_type(math.prod(shape)))
    for index, size in zip(indexes[1:], shape[1:], strict=True):
        flat *= size
        flat += index
    return flat.astype(np.intp)


def _marginalize_histograms(
    joint_hists: Sequence[np.ndarray],
    groups: Sequence[Sequence[int]],
    sizes: Sequence[int],
) -> np.ndarray:
    """Reduce the groups' joint histograms to marginals indexed by leaf, feature and bin."""
    marginals = np.zeros(
        (len(joint_hists[0]), len(sizes), N_BINS), joint_hists[0].dtype
    )
    for group, joint in zip(groups, joint_hists, strict=True):
        for feature in group:
            joint = joint.reshape(len(marginals), sizes[feature], -1)
            marginals[:, feature, : sizes[feature]] = joint.sum(axis=2)
            joint = joint.sum(axis=1)
    return marginals


@cache
def _exempt_modules_from_gc() -> None:
    """Freeze live objects so that garbage collection skips loaded modules.

    Workers run GC after each task, and scanning modules takes as long as building a histogram.
    """
    gc.collect()
    gc.freeze()
