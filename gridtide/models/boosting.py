"""Histogram-based gradient-boosted trees with patience-based early stopping.

Rows are binned once and cached in blocks, using a few dozen bytes per row. Each tree level then
takes one Spark aggregation over all blocks, with a result size independent of the row count.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from gridtide.models import trees as arithmetic
from gridtide.models.encoding import INITIAL_ESTIMATE, LEVEL, VECTOR
from gridtide.models.trees import Block, Ensemble, Tree
from gridtide.schemas import PANEL_KEY
from gridtide.session import add_package_to_worker_path

# Every tree level scans all partitions, so they should be neither too small nor too large.
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000
ROWS_PER_BLOCK = 100_000

# Above this task count, histograms are summed with a two-level treeReduce.
MAX_DIRECT_TASKS = 128

# Approximate sample size for computing bin edges. All rows are still binned and used for training.
ROWS_FOR_EDGES = 20_000

# Residuals are persisted at this interval; in between, they are recomputed from the pending trees.
TREES_PER_CHECKPOINT = 4

# After this many checkpoints, recompute residuals from the first in one step to keep lineage short.
CHECKPOINTS_PER_LINEAGE = 25

# The root histogram is updated incrementally. Recompute it at this interval to reset rounding error.
TREES_PER_FULL_TALLY = 50

# Floating-point sums vary slightly with row order, which must not affect split selection.
GAIN_TOLERANCE = 1e-9
MIN_WEIGHT_SHARE = 1e-13

CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    ``learning_rate`` is the step size: the first tree has full weight, and each later tree
    follows the gradient of the squared error, which is twice the residual. ``patience`` is the
    number of iterations without validation improvement before stopping. Boosting is initialized
    from each row's recent level or, with ``linear_start``, from a regression, which leaves much
    smaller residuals for the trees to fit.
    """

    learning_rate: float = 0.05
    max_depth: int = 6
    min_rows_per_leaf: int = 20
    max_iterations: int = 500
    patience: int = 20
    linear_start: bool = False
    seed: int = 0


DEFAULT_SETTINGS = BoostingSettings()


@dataclass(frozen=True)
class StoppingPoint:
    """The best iteration and the last one evaluated, both one-based."""

    best: int
    last: int


def stopping_point(errors: Sequence[float], patience: int) -> StoppingPoint:
    """Find the best iteration, stopping after ``patience`` iterations without improvement."""
    best = 1
    for iteration, error in enumerate(errors, start=1):
        if error < errors[best - 1]:
            best = iteration
        if iteration - best >= patience:
            return StoppingPoint(best, iteration)
    return StoppingPoint(best, len(errors))


@dataclass(frozen=True)
class Examples:
    """Binned rows as an RDD of ``Block``, with ``pending`` trees not yet applied to residuals."""

    blocks: RDD
    edges: list[list[float]]
    n_rows: int
    pending: Sequence[Tree] = ()

    @property
    def sizes(self) -> list[int]:
        """The number of bins for each feature."""
        return [len(edges) + 1 for edges in self.edges]


class Residuals:
    """Maintains cached residuals as trees are added to the model. Call ``close`` to unpersist."""

    def __init__(self, rows: Examples) -> None:
        self.current = self._first = rows
        self._trees = []
        self._n_stored = 0
        self._cached = [rows.blocks.persist(CACHE_STORAGE_LEVEL)]

    def lower(self, trees: Sequence[Tree]) -> None:
        """Apply new ``trees`` to the residuals. Call after ``current`` has been materialized."""
        # The original examples are cheap to reread, but the base RDD of a later lineage is not.
        base_rdds = (
            [self._first.blocks] if self._n_stored >= CHECKPOINTS_PER_LINEAGE else []
        )
        self._keep_only(self.current.blocks, *base_rdds)
        self._trees += trees
        rows = replace(self.current, pending=(*self.current.pending, *trees))
        if len(rows.pending) >= TREES_PER_CHECKPOINT:
            self._n_stored += 1
            if starts_new_lineage := self._n_stored % CHECKPOINTS_PER_LINEAGE == 0:
                rows = replace(self._first, pending=tuple(self._trees))
            updated_blocks = rows.blocks.map(partial(arithmetic.after, rows.pending))
            self._cached.append(updated_blocks.persist(CACHE_STORAGE_LEVEL))
            rows = replace(self._first, blocks=updated_blocks)
            if starts_new_lineage:
                self._first, self._trees = rows, []
        self.current = rows

    def close(self) -> None:
        """Unpersist all cached RDDs."""
        self._keep_only()

    def _keep_only(self, *required_rdds: RDD) -> None:
        for blocks in set(self._cached).difference(required_rdds):
            self._cached.remove(blocks)
            blocks.unpersist()


@dataclass(frozen=True)
class GrownTree:
    """A fitted tree and its leaf histograms from before the final level of splits."""

    tree: Tree
    by_leaf: list[np.ndarray]

    def lowered(self, root: np.ndarray, rows: Examples) -> np.ndarray:
        """Return the ``root`` histogram with this tree's predictions subtracted from its residuals.

        Only the weights of the smaller children in the final level still need to be computed.
        """
        delta = sum(
            value * leaf[1] for value, leaf in zip(self.tree.values, self.by_leaf)
        )
        if len(self.tree.values) > len(self.by_leaf):
            aggregate = partial(
                arithmetic.value_changes, self.tree, len(self.by_leaf), rows.sizes
            )
            delta += _sum_arrays(rows.blocks.mapPartitions(aggregate))
        return np.stack([root[0], root[1], root[2] - delta])


class TreeLearner(Estimator):
    """Grows one least-squares tree on the residuals of ``Examples``, level by level.

    Starts from ``root``, the histogram of all rows. Only the smaller child of each split is
    aggregated; its sibling is derived from the parent by histogram subtraction.
    """

    def __init__(
        self, settings: BoostingSettings, step: float, root: np.ndarray
    ) -> None:
        super().__init__()
        self.settings = settings
        self.step = step
        self.root = root

    def _fit(self, dataset: Examples) -> GrownTree:
        splits, histograms = [], [self.root.copy()]
        totals = {0: histograms[0][:, 0].sum(axis=1)}
        min_weight = MIN_WEIGHT_SHARE * totals[0][1]
        frontier = [0]
        for depth in range(1, self.settings.max_depth + 1):
            current_leaves, frontier = frontier, []
            for leaf in current_leaves:
                if split := _best_split(
                    histograms[leaf], self.settings.min_rows_per_leaf, min_weight
                ):
                    new_leaf = len(splits) + 1
                    rule, totals[new_leaf], totals[leaf] = split
                    splits.append((leaf, *rule))
                    frontier += [leaf, new_leaf]
            if not frontier or depth == self.settings.max_depth:
                break
            for child_histogram in _histograms(dataset, splits, len(histograms)):
                histograms[splits[len(histograms) - 1][0]] -= child_histogram
                histograms.append(child_histogram)
        means = (residual / weight for _, weight, residual in totals.values())
        return GrownTree(
            Tree(splits, [float(self.step * mean) for mean in means]), histograms
        )


def sample_binning_rows(rows: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Sample rows for computing bin edges, by key hash so that row order has no effect."""
    stride = max(1, n_rows // ROWS_FOR_EDGES)
    return rows.filter(xxhash64(lit(seed), *PANEL_KEY) % stride == 0)


def bin_edges(encoded: DataFrame) -> list[list[float]]:
    """Compute each feature's bin edges from the encoded output of ``sample_binning_rows``."""
    vectors = encoded.select(VECTOR).toArrow()[VECTOR].combine_chunks()
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return [arithmetic.bin_edges(values) for values in matrix.T]


def build_examples(
    encoded: DataFrame, n_rows: int, edges: list[list[float]]
) -> Examples:
    """Convert encoded rows to binned, weighted training examples.

    The label is demand divided by level, minus the initial estimate. The weight is the squared
    level, so the weighted loss equals the unweighted squared error of demand.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch[0].flatten().to_numpy().reshape(-1, len(edges) + 2)
            if not np.isfinite(matrix).all():
                raise ValueError(
                    "Demand and features must be finite to be learnt from."
                )
            arrays = arithmetic.assign_bins(matrix[:, :-2], edges), *matrix.T[-2:]
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], names=Block._fields
            )

    def unpack(chunks: Iterator[tuple[bytes, bytes, bytes]]) -> Iterator[Block]:
        for chunk in chunks:
            buffer, size = [chunk], len(chunk[0])
            while size < ROWS_PER_BLOCK * len(edges) and (chunk := next(chunks, None)):
                buffer.append(chunk)
                size += len(chunk[0])
            bins, *float_cols = zip(*buffer)
            bins = [
                np.frombuffer(part, np.uint8).reshape(len(edges), -1) for part in bins
            ]
            yield Block(
                np.hstack(bins),
                *(np.frombuffer(b"".join(parts)) for parts in float_cols),
            )

    spark = encoded.sparkSession
    add_package_to_worker_path(spark)
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / MAX_ROWS_PER_TASK / n_cores)
    n_tasks = max(1, min(n_waves * n_cores, n_rows // MIN_ROWS_PER_TASK))
    label = f"demand_mwh / {LEVEL} - {INITIAL_ESTIMATE}"
    weight = f"{LEVEL} * {LEVEL}"
    features = (f"{VECTOR}[{i}]" for i in range(len(edges)))
    # A single array column transfers to Python faster than the equivalent separate columns.
    row_sql = ", ".join(f"double({expr})" for expr in (*features, weight, label))
    packed = (
        encoded.selectExpr(f"array({row_sql}) AS numbers")
        .mapInArrow(pack, ", ".join(f"{name} binary" for name in Block._fields))
        .repartition(n_tasks)
    )
    return Examples(packed.rdd.mapPartitions(unpack), edges, n_rows)


def fit_ensemble(train: Examples, settings: BoostingSettings, n_trees: int) -> Ensemble:
    """Boost for exactly ``n_trees`` iterations."""
    with closing(_boost(train, settings)) as tree_iter:
        return Ensemble(train.edges, list(islice(tree_iter, n_trees)))


def fit_with_early_stopping(
    train: Examples, valid: Examples, settings: BoostingSettings
) -> tuple[Ensemble, StoppingPoint]:
    """Boost until validation error stops improving; return all fitted trees and the stopping point.

    Trees are validated in batches, each covering the iterations left before patience could run out.
    Each tree is fitted and validated once, and none is fitted past the stopping point.
    """
    trees = []
    errors = []
    stop = StoppingPoint(best=1, last=0)
    with closing(_boost(train, settings)) as tree_iter, closing(
        Residuals(valid)
    ) as holdout:
        while (
            n_needed := min(stop.best + settings.patience, settings.max_iterations)
            - stop.last
        ):
            new_trees = list(islice(tree_iter, n_needed))
            trees += new_trees
            errors += rmse_by_iteration(
                Ensemble(train.edges, new_trees), holdout.current
            )
            holdout.lower(new_trees)
            stop = stopping_point(errors, settings.patience)
    return Ensemble(train.edges, trees), stop


def rmse_by_iteration(model: Ensemble, rows: Examples) -> list[float]:
    """Return the RMSE in megawatt-hours after each iteration. ``rows`` must not be empty."""
    blocks = rows.blocks.map(partial(arithmetic.after, rows.pending))
    squared_errors = _sum_arrays(
        blocks.map(partial(arithmetic.squared_errors, model.trees))
    )
    return np.sqrt(squared_errors / rows.n_rows).tolist()


def truncate_ensemble(model: Ensemble, n_trees: int) -> Ensemble:
    """Return the model truncated to its first ``n_trees`` trees, without refitting."""
    return replace(model, trees=model.trees[:n_trees])


def predict_correction(spark: SparkSession, model: Ensemble) -> Column:
    """Return the ensemble's additive correction to each encoded row's initial estimate."""

    @arrow_udf("double")
    def sum_of_trees(vectors: pa.Array) -> pa.Array:
        return pa.array(
            model.predict(vectors.flatten().to_numpy().reshape(-1, len(model.edges)))
        )

    add_package_to_worker_path(spark)
    return sum_of_trees(VECTOR)


def _boost(train: Examples, settings: BoostingSettings) -> Iterator[Tree]:
    """Yield boosted trees indefinitely. Closing the iterator unpersists its cached RDDs."""
    with closing(Residuals(train)) as residuals:
        for iteration in count():
            rows, step = residuals.current, (
                2 * settings.learning_rate if iteration else 1.0
            )
            if iteration % TREES_PER_FULL_TALLY == 0:
                (root,) = _histograms(rows, [], 0)
            fitted = TreeLearner(settings, step, root).fit(rows)
            yield fitted.tree
            if (iteration + 1) % TREES_PER_FULL_TALLY:
                root = fitted.lowered(root, rows)
            residuals.lower([fitted.tree])


def _histograms(rows: Examples, splits: list[tuple], first_leaf: int) -> np.ndarray:
    aggregate = partial(
        arithmetic.histograms, Tree(splits, []), first_leaf, rows.sizes, rows.pending
    )
    return _sum_arrays(rows.blocks.mapPartitions(aggregate))


def _sum_arrays(arrays: RDD) -> np.ndarray:
    use_direct_reduce = arrays.getNumPartitions() <= MAX_DIRECT_TASKS
    return arrays.reduce(add) if use_direct_reduce else arrays.treeReduce(add)


def _best_split(
    histogram: np.ndarray, min_rows: int, min_weight: float
) -> tuple[tuple[int, int, bool], np.ndarray, np.ndarray] | None:
    """Return the highest-gain split rule and the totals of its smaller and larger child, if any."""
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    n_rows, weight = np.minimum(left[:2], right[:2])
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = left[1] * right[1] * (left[2] / left[1] - right[2] / right[1]) ** 2
    gains = np.where((n_rows >= max(min_rows, 1)) & (weight > min_weight), gains, 0)
    if not gains.any():
        return None
    best_index = np.argmax(gains >= gains.max() * (1 - GAIN_TOLERANCE))
    feature, last_bin = divmod(int(best_index), arithmetic.N_BINS)
    left = left[:, feature, last_bin]
    right = right[:, feature, last_bin]
    if right[0] < left[0]:
        return (feature, last_bin, True), right, left
    return (feature, last_bin, False), left, right
