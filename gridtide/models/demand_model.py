"""Fitted demand model with scoring and persistence."""

import json
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from gridtide import schemas
from gridtide.functions.errors import clip_at_zero
from gridtide.models.boosting import predict_correction
from gridtide.models.encoding import (
    INITIAL_ESTIMATE,
    HOLIDAY_SCHEMA,
    LEVEL,
    FeatureEncoder,
)
from gridtide.models.profiles import PROFILE_SCHEMA
from gridtide.models.trees import Ensemble
from gridtide.operators.accuracy import PREDICTED
from gridtide.operators.features import CATEGORICAL_FEATURES, all_not_null
from gridtide.session import run_concurrently
from gridtide.sources import filesystem


@dataclass(frozen=True)
class DemandModel:
    """A boosted tree ensemble and the feature encoder it was trained with."""

    encoder: FeatureEncoder
    trees: Ensemble

    @property
    def features(self) -> list[str]:
        """Names of the model's input columns. Other columns do not affect predictions."""
        return self.encoder.features

    @property
    def numeric_features(self) -> list[str]:
        """Names of the numeric features."""
        return [name for name in self.features if name not in CATEGORICAL_FEATURES]

    @property
    def categorical_features(self) -> list[str]:
        """Names of the categorical features."""
        return [name for name in self.features if name in CATEGORICAL_FEATURES]

    def predict(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        """Add a finite, non-negative prediction to each row, even if features are missing."""
        encoded_df = self.encoder.transform(df)
        ratio = col(INITIAL_ESTIMATE) + predict_correction(df.sparkSession, self.trees)
        demand = least(ratio * col(LEVEL), lit(sys.float_info.max))
        return encoded_df.select(*df.columns, clip_at_zero(demand).alias(output_col))

    def score(self, df: DataFrame) -> DataFrame:
        """Add predictions and a ``complete`` flag marking rows with no null features."""
        return self.predict(df.withColumn("complete", all_not_null(self.features)))

    def save(self, path: str) -> None:
        """Save the model to a new directory, writing ``model.json`` last as a success marker."""
        spark = self.encoder.profiles.sparkSession
        run_concurrently(
            spark,
            lambda: filesystem.write_note(
                spark, f"{path}/trees.json", self.trees.to_json()
            ),
            lambda: self.encoder.profiles.write.parquet(f"{path}/series_profiles"),
            lambda: self.encoder.holiday_effects.write.parquet(
                f"{path}/holiday_effects"
            ),
        )
        metadata = {
            "features": self.features,
            "means": self.encoder.means,
            "guess_weights": self.encoder.guess_weights,
        }
        filesystem.write_note(
            spark, f"{path}/model.json", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        """Load a model written by ``save``."""
        metadata_json = filesystem.read_text_file(spark, f"{path}/model.json")
        if not metadata_json:
            raise FileNotFoundError(f"No complete model at {path}")
        trees_json = filesystem.read_text_file(spark, f"{path}/trees.json")
        if not trees_json:
            raise ValueError(
                f"The model at {path} has an earlier format; train it again."
            )
        profiles_df = spark.read.schema(schemas.to_ddl(PROFILE_SCHEMA)).parquet(
            f"{path}/series_profiles"
        )
        holidays_df = spark.read.schema(schemas.to_ddl(HOLIDAY_SCHEMA)).parquet(
            f"{path}/holiday_effects"
        )
        encoder = FeatureEncoder(
            profiles=profiles_df,
            holiday_effects=holidays_df,
            **json.loads(metadata_json),
        )
        return cls(encoder, Ensemble.from_json(trees_json))
