"""Model training and evaluation on the validation set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, lit, posexplode

from gridtide.functions import errors
from gridtide.models import boosting
from gridtide.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from gridtide.models.demand_model import DemandModel
from gridtide.models.encoding import FeatureEncoder
from gridtide.models.trees import Ensemble
from gridtide.operators import accuracy
from gridtide.operators.features import feature_names
from gridtide.operators.quantiles import exact_quantiles
from gridtide.operators.splits import TRAIN, VALID
from gridtide.session import materialize, materialize_sized, run_concurrently


@dataclass(frozen=True)
class TrainingRun:
    """A trained model and the data needed to report on its training.

    ``all_trees`` is the untruncated ensemble, including trees fitted after the best iteration.
    """

    model: DemandModel
    valid_rows: DataFrame
    n_train_rows: int
    n_valid_rows: int
    all_trees: Ensemble
    train_examples: boosting.Examples
    valid_examples: boosting.Examples

    @property
    def best_iteration(self) -> int:
        """The number of trees in the final model."""
        return self.model.trees.getNumTrees

    def metrics(self) -> dict[str, float | int | None]:
        """Compute error metrics for the model and operator forecasts on the validation set."""
        scored_df = materialize(
            self.model.predict(self.valid_rows).drop(*self.model.numeric_features)
        )
        model_scores, operator_scores, median_ape = run_concurrently(
            scored_df.sparkSession,
            accuracy.overall_scores(scored_df).first,
            accuracy.operator_scores(scored_df).first,
            lambda: _median_ape(scored_df),
        )
        return {
            "n_train_rows": self.n_train_rows,
            "n_valid_rows": self.n_valid_rows,
            "n_ba": model_scores["n_ba"],
            "best_iteration": self.best_iteration,
            "mape": model_scores["mape"],
            "median_ape": median_ape,
            "mape_per_ba_mean": model_scores["mape_per_ba_mean"],
            "rmse": model_scores["rmse"],
            "operator_mape": operator_scores["mape"],
            "operator_rmse": operator_scores["rmse"],
        }

    def learning_curve(self) -> DataFrame:
        """Return training and validation RMSE per iteration, without clipping predictions at 0."""
        examples_by_metric = {
            "train_rmse": self.train_examples,
            "valid_rmse": self.valid_examples,
        }
        curves = [
            lit(boosting.rmse_by_iteration(self.all_trees, examples)).alias(name)
            for name, examples in examples_by_metric.items()
        ]
        iteration = col("index") + 1
        return (
            self.valid_rows.sparkSession.range(1, numPartitions=1)
            .select(posexplode(arrays_zip(*curves)).alias("index", "errors"))
            .select(
                iteration.alias("iteration"),
                "errors.*",
                (iteration == self.best_iteration).alias("is_best"),
                lit(self.n_train_rows).cast("bigint").alias("n_train_rows"),
                lit(self.n_valid_rows).cast("bigint").alias("n_valid_rows"),
            )
        )


def fit(df: DataFrame, settings: BoostingSettings) -> DemandModel:
    """Fit on all the labelled rows given, for exactly ``settings.max_iterations`` iterations."""
    features = feature_names(df)
    return fit_materialized(
        materialize_sized(df.select("date", "demand_mwh", *features)), settings
    )


def fit_materialized(df: DataFrame, settings: BoostingSettings) -> DemandModel:
    """Like ``fit``, but without materializing a copy. ``df`` should be cheap to scan repeatedly."""
    encoder, examples = _prepare_training_data(df, df.count(), settings)
    return DemandModel(
        encoder, boosting.fit_ensemble(examples, settings, settings.max_iterations)
    )


def train(
    split_df: DataFrame, settings: BoostingSettings = DEFAULT_SETTINGS
) -> TrainingRun:
    """Fit on ``split_train_validation`` output, using validation rows only for early stopping."""
    df = materialize_sized(split_df)
    split_counts = dict(df.groupBy("split").count().collect())
    n_train = split_counts.get(TRAIN, 0)
    n_valid = split_counts.get(VALID, 0)
    train_df, valid_df = (df.filter(col("split") == name) for name in (TRAIN, VALID))

    encoder, train_examples = _prepare_training_data(train_df, n_train, settings)
    if n_valid == 0:
        raise ValueError(
            "No held-out row has a demand and all features, so none can validate."
        )
    valid_examples = boosting.build_examples(
        encoder.transform(valid_df), n_valid, train_examples.edges
    )
    trees, early_stopping = boosting.fit_with_early_stopping(
        train_examples, valid_examples, settings
    )
    model = DemandModel(encoder, boosting.truncate_ensemble(trees, early_stopping.best))
    return TrainingRun(
        model, valid_df, n_train, n_valid, trees, train_examples, valid_examples
    )


def _prepare_training_data(
    df: DataFrame, n_rows: int, settings: BoostingSettings
) -> tuple[FeatureEncoder, boosting.Examples]:
    if n_rows == 0:
        raise ValueError(
            "No row has a demand and all features; training needs a longer history."
        )
    encoder = FeatureEncoder.fit(df, feature_names(df), settings.linear_start)
    edges = boosting.bin_edges(
        encoder.transform(boosting.sample_binning_rows(df, n_rows, settings.seed))
    )
    return encoder, boosting.build_examples(encoder.transform(df), n_rows, edges)


def _median_ape(scored_df: DataFrame) -> float | None:
    error = errors.floored_pct_error(col("demand_mwh"), col(accuracy.PREDICTED))
    row = exact_quantiles(
        scored_df.select("split", error.alias("value")), ["split"], bins=2
    ).first()
    return None if row is None else row["quantiles"][1]
