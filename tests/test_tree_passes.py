"""Tests that boosting limits its passes over the data without changing the fitted trees."""

from contextlib import closing

import numpy as np
import pytest

from gridtide.models import boosting, trees
from gridtide.models.boosting import BoostingSettings

N_ROWS = 2_000


@pytest.fixture(scope="module")
def examples(spark):
    random_exprs = (
        f"double(pmod(xxhash64(id, '{name}'), 50)) AS {name}" for name in "abcde"
    )
    df = spark.range(N_ROWS, numPartitions=2).selectExpr(*random_exprs)
    encoded_df = df.selectExpr(
        "array(a, b, c % 3) AS vector",
        "pow(1.2, d) AS level",
        "1D AS guess",
        "pow(1.2, d) * (sin(a / 9) * b + c % 3 + e / 9) AS demand_mwh",
    )
    return boosting.build_examples(encoded_df, N_ROWS, boosting.bin_edges(encoded_df))


@pytest.mark.parametrize("min_rows_per_leaf", [20, 600])
def test_only_first_tree_builds_histograms_from_all_rows(
    examples, monkeypatch, min_rows_per_leaf
):
    settings = BoostingSettings(max_depth=3, min_rows_per_leaf=min_rows_per_leaf)
    original_histograms = boosting._histograms
    first_leaves = []

    def spy_histograms(dataset, splits, first_leaf):
        first_leaves.append(first_leaf)
        return original_histograms(dataset, splits, first_leaf)

    monkeypatch.setattr(boosting, "_histograms", spy_histograms)
    incremental_model = boosting.fit_ensemble(examples, settings, 6)
    assert first_leaves.count(0) == 1

    monkeypatch.setattr(boosting, "TREES_PER_FULL_TALLY", 1)
    full_scan_model = boosting.fit_ensemble(examples, settings, 6)
    for actual, expected in zip(
        incremental_model.trees, full_scan_model.trees, strict=True
    ):
        assert actual.splits == expected.splits
        np.testing.assert_allclose(
            actual.values, expected.values, rtol=1e-9, atol=1e-12
        )


def test_each_tree_is_validated_once(examples, monkeypatch):
    original_rmse = boosting.rmse_by_iteration
    errors = []

    def spy_rmse(model, dataset):
        errors.extend(result := original_rmse(model, dataset))
        return result

    monkeypatch.setattr(boosting, "rmse_by_iteration", spy_rmse)
    monkeypatch.setattr(boosting, "CHECKPOINTS_PER_LINEAGE", 2)
    settings = BoostingSettings(max_depth=1, max_iterations=12, patience=2)
    model, _ = boosting.fit_with_early_stopping(examples, examples, settings)
    assert len(errors) == 12
    assert errors == pytest.approx(original_rmse(model, examples), rel=1e-12)


def test_histograms_batch_new_leaf_rows_across_blocks(monkeypatch):
    bins = np.arange(20_000).reshape(1, -1) % 4
    block = trees.Block(
        bins.astype(np.uint8), np.full(20_000, 2.0), np.full(20_000, 3.0)
    )
    tree = trees.Tree([(0, 0, 2, True)], [0.0, 1.0])
    original_after = trees.after
    batch_sizes = []

    def spy_after(pending_trees, batch):
        batch_sizes.append(len(batch.weights))
        return original_after(pending_trees, batch)

    monkeypatch.setattr(trees, "after", spy_after)
    (histogram,) = trees.histograms(tree, 1, [4], [tree], [block] * 13)
    assert batch_sizes == [60_000, 5_000]
    assert histogram[0, :, 0, 3].tolist() == [65_000, 130_000, 260_000]
    assert np.count_nonzero(histogram) == 3


def test_lineage_truncation_does_not_recompute_from_first_tree(
    spark, examples, monkeypatch
):
    n_applied = spark.sparkContext.accumulator(0)

    def fake_after(pending_trees, block):
        n_applied.add(len(pending_trees) * len(block.weights))
        return block._replace(
            residuals=block.residuals - sum(t.values[0] for t in pending_trees)
        )

    def sum_residuals(dataset):
        return dataset.blocks.map(lambda block: block.residuals.sum()).sum()

    monkeypatch.setattr(trees, "after", fake_after)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(boosting, "CHECKPOINTS_PER_LINEAGE", 2)
    with closing(boosting.Residuals(examples)) as residuals:
        initial_sum = sum_residuals(residuals.current)
        for n_trees in range(1, 9):
            residuals.lower([trees.Tree([], [1.0])])
            assert sum_residuals(residuals.current) == pytest.approx(
                initial_sum - n_trees * N_ROWS
            )
    assert n_applied.value == 12 * N_ROWS


def test_examples_are_unpersisted_once_residuals_are_cached(examples):
    with closing(boosting.Residuals(examples)) as residuals:
        for _ in range(boosting.TREES_PER_CHECKPOINT + 1):
            assert examples.blocks.is_cached
            residuals.current.blocks.count()
            residuals.lower([trees.Tree([], [1.0])])
        assert residuals.current.blocks.is_cached and not examples.blocks.is_cached


def test_examples_are_sent_to_python_as_single_array_column(spark, monkeypatch):
    encoded_df = spark.range(3, numPartitions=1).selectExpr(
        "array(double(id), double(2 - id)) AS vector",
        "2D AS level",
        "1D AS guess",
        "4D * id AS demand_mwh",
    )
    original_map_in_arrow = type(encoded_df).mapInArrow
    input_dtypes = []

    def spy_map_in_arrow(df, *args):
        input_dtypes.extend(dtype for _, dtype in df.dtypes)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(encoded_df), "mapInArrow", spy_map_in_arrow)
    (block,) = boosting.build_examples(
        encoded_df, 3, [[0.5, 1.5], [0.5]]
    ).blocks.collect()
    assert [array.tolist() for array in block] == [
        [[0, 1, 2], [1, 1, 0]],
        [4, 4, 4],
        [-1, 1, 3],
    ]
    assert input_dtypes == ["array<double>"]
