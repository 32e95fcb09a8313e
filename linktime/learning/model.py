"""A fitted window travel time model and the metadata needed to rebuild its input features."""

import logging
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession

from linktime.columns import FeatureSet
from linktime.learning.explain import load_tree_nodes
from linktime.learning.features import FEATURES, ensure_feature_vectors
from linktime.learning.learners import Regressor
from linktime.sources import files

log = logging.getLogger(__name__)

_METADATA_FILE = "model.json"
_STAGES_DIR = "stages"


@dataclass(frozen=True)
class WindowModel:
    """A fitted regressor with its feature set, window length in seconds and training row count."""

    regressor: Regressor
    features: FeatureSet
    seconds: int
    training_rows: int | None

    @property
    def is_untrained(self) -> bool:
        """Whether the training set was empty, in which case the model always predicts 0."""
        return self.training_rows == 0

    @cached_property
    def nodes(self) -> list[Row]:
        """The tree nodes of a GBT model, as returned by ``load_tree_nodes``."""
        return load_tree_nodes(self.regressor)

    def predict(self, samples: DataFrame) -> DataFrame:
        """Score the samples, replacing their features with a prediction."""
        return self.regressor.transform(ensure_feature_vectors(samples)).drop(FEATURES)

    def save(self, spark: SparkSession, path: str) -> str:
        """Save the model to a new directory, writing the metadata last, and return the path."""
        PipelineModel([self.regressor]).save(files.join(path, _STAGES_DIR))
        metadata = {
            "seconds": self.seconds,
            "training_rows": self.training_rows,
            "levels": self.features.levels,
            "with_ratios": self.features.with_ratios,
            "feature_names": self.features.names,
        }
        files.create_json(spark, files.join(path, _METADATA_FILE), metadata)
        return str(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. Raise if it is incomplete or its features cannot be built."""
        if not files.exists(spark, files.join(path, _METADATA_FILE)):
            raise FileNotFoundError(f"there is no complete model at {path}")
        metadata = files.read_json(spark, files.join(path, _METADATA_FILE))
        features = FeatureSet(metadata["levels"], metadata["with_ratios"])
        if features.names != metadata["feature_names"]:
            raise ValueError(
                f"the model at {path} needs other features than this version builds"
            )
        (regressor,) = PipelineModel.load(files.join(path, _STAGES_DIR)).stages
        model = cls(
            regressor, features, metadata["seconds"], metadata.get("training_rows")
        )
        if model.is_untrained:
            log.warning("the model at %s has learned from no rows and predicts 0", path)
        return model
