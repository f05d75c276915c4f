"""Test the tree learner against MLlib and check the storage use and job count of training."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from gridtide import schemas
from gridtide.models import backtests, boosting, training, trees
from gridtide.models.boosting import BoostingSettings
from gridtide.operators import facts, splits
from gridtide.session import materialize
from tests.builders import make_df, make_seasonal_readings

N_ROWS = 3_000
TINY_MODEL_SETTINGS = BoostingSettings(max_depth=2, max_iterations=2)


@pytest.fixture(scope="module")
def fact():
    demand, weather = make_seasonal_readings(120)
    log_dfs = make_df(schemas.DEMAND_READINGS, demand), make_df(
        schemas.WEATHER_READINGS, weather
    )
    return materialize(facts.demand_fact(*log_dfs))


@pytest.fixture(scope="module")
def encoded(spark):
    """Return rows with low-cardinality features so all learners try the same splits."""
    random_exprs = (
        f"double(pmod(xxhash64(id, '{name}'), 20)) AS {name}" for name in "abcde"
    )
    df = spark.range(N_ROWS, numPartitions=3).selectExpr(*random_exprs)
    return df.selectExpr(
        "array(a, b, c) AS vector",
        "1 + d AS level",
        "1D AS guess",
        "(1 + d) * (sin(a) * b + sqrt(c) + e / 9) AS demand_mwh",
    )


@pytest.fixture
def examples(encoded, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", N_ROWS // 4)
    return boosting.build_examples(encoded, N_ROWS, boosting.bin_edges(encoded))


def test_predictions_match_mllib(spark, encoded, examples):
    model = boosting.fit_ensemble(examples, BoostingSettings(), 6)
    train_df = encoded.selectExpr(
        "*", "demand_mwh / level - guess AS label", "level * level AS weight"
    )
    train_df = train_df.withColumn("features", array_to_vector("vector"))
    regressor = GBTRegressor(
        maxIter=6, stepSize=0.05, maxDepth=6, minInstancesPerNode=20, weightCol="weight"
    )
    predictions_df = (
        regressor.fit(train_df)
        .transform(train_df)
        .select("prediction", boosting.predict_correction(spark, model))
    )
    np.testing.assert_allclose(
        *np.array(predictions_df.collect()).T, rtol=1e-9, atol=1e-9
    )


def test_examples_use_one_byte_per_feature(examples):
    sizes = examples.blocks.map(lambda block: sum(array.nbytes for array in block))
    assert sizes.sum() == N_ROWS * (3 + 8 + 8)


def test_high_cardinality_feature_gets_equal_frequency_bins():
    values = np.arange(3200.0) ** 3
    (bins,) = trees.assign_bins(values[:, None], [trees.bin_edges(values)])
    assert np.bincount(bins).tolist() == [100] * trees.N_BINS


def test_folds_do_not_materialize_training_data(fact, monkeypatch):
    for name in ("materialize", "materialize_sized"):
        monkeypatch.setattr(
            training, name, lambda _: pytest.fail("copied"), raising=False
        )
    assert (
        backtests.walk_forward(
            fact, TINY_MODEL_SETTINGS, n_folds=2, fold_days=5
        ).count()
        == 4 * 2 * 5
    )


def test_training_runs_one_job_per_tree_level_and_leaves_blocks_uncached(
    spark, examples
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "levels")
    try:
        boosting.fit_ensemble(examples, BoostingSettings(max_depth=3), 6)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("levels")) == 3 * 6
    assert not examples.blocks.is_cached


def test_checkpoint_interval_does_not_change_model(examples, monkeypatch):
    baseline_model = boosting.fit_ensemble(examples, TINY_MODEL_SETTINGS, 5)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(boosting, "CHECKPOINTS_PER_LINEAGE", 2)
    assert boosting.fit_ensemble(examples, TINY_MODEL_SETTINGS, 5) == baseline_model


def test_scoring_does_not_shuffle_features(spark, fact, capsys):
    labelled_df = materialize(splits.filter_labelled_rows(fact))
    model = training.fit_materialized(labelled_df, TINY_MODEL_SETTINGS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        model.predict(labelled_df).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert " Exchange " not in capsys.readouterr().out


def test_features_with_few_bins_share_a_histogram():
    assert trees.input_groups([7, 32, 2, 12, 32, 2, 1]) == [[1, 4, 6], [3, 0, 2, 5]]


@pytest.mark.parametrize(("n_splits", "first_leaf"), [(0, 0), (7, 4), (300, 1)])
def test_grouped_histograms_match_row_by_row_reference(n_splits, first_leaf):
    rng = np.random.default_rng(0)
    bins_per_feature = [32, 7, 32, 2, 12, 1, 20]
    bins = np.array(
        [rng.integers(n_bins, size=203) for n_bins in bins_per_feature], np.uint8
    )
    block = trees.Block(bins, rng.random(203), rng.normal(size=203))
    tree = trees.Tree(
        [
            (n // 2, n % 7, bins_per_feature[n % 7] // 3, n % 3 > 0)
            for n in range(n_splits)
        ],
        [],
    )
    pending_tree = trees.Tree([(0, 1, 3, True)], [0.5, -2.0])

    expected = np.zeros((n_splits + 1, 3, len(bins_per_feature), trees.N_BINS))
    for row, weight, residual in zip(
        bins.T, block.weights, block.residuals, strict=True
    ):
        leaf = 0
        updated_residual = residual - (-2.0 if row[1] > 3 else 0.5)
        for new_leaf, (parent, feature, last_bin, is_upper) in enumerate(
            tree.splits, start=1
        ):
            leaf = (
                new_leaf
                if leaf == parent and (row[feature] > last_bin) == is_upper
                else leaf
            )
        expected[leaf, :, range(len(bins_per_feature)), row] += (
            1,
            weight,
            weight * updated_residual,
        )
    (actual,) = trees.histograms(
        tree, first_leaf, bins_per_feature, [pending_tree], [block, block]
    )
    np.testing.assert_allclose(
        actual, 2 * expected[first_leaf:], rtol=1e-12, atol=1e-12
    )


def test_assign_bins_matches_searchsorted():
    values = np.array([-np.inf, -1, -0.0, 0, 0.5, 1, 30, 31, np.inf, np.nan])
    edges = [[], [0.0], np.arange(31.0).tolist()]
    actual = trees.assign_bins(np.column_stack([values] * len(edges)), edges)
    assert actual.tolist() == [
        np.searchsorted(feature_edges, values).tolist() for feature_edges in edges
    ]
