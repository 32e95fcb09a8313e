"""Regression estimators and helpers for partitioning training data and fitting models."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat

from linktime.columns import LABEL, prediction_column
from linktime.learning.features import FEATURES, ensure_feature_vectors
from linktime.learning.moments import compute_moments
from linktime.operators.split import SEED
from linktime.sources.scratch import shared_folder

log = logging.getLogger(__name__)

Learner = GBTRegressor | LinearRegression
Regressor = GBTRegressionModel | LinearRegressionModel

LEARNERS = ("gbt", "histogram", "linear")

# Standard GBT defaults.
DEFAULT_NUM_TREES = 20
DEFAULT_MAX_DEPTH = 5
DEFAULT_MAX_BINS = 32
DEFAULT_STEP_SIZE = 0.1

# Histogram GBT defaults. A depth of 5 allows at most 32 leaves per tree.
HISTOGRAM_NUM_TREES = 100
HISTOGRAM_MAX_BINS = 255
HISTOGRAM_MIN_LEAF_ROWS = 20

# Each task sends a full set of histograms per tree level, so partition size and count grow at the
# same rate from the minimum. The size is capped because a task keeps its binned rows in memory.
_MIN_TASK_ROWS = 1_000
_MAX_TASK_ROWS = 400_000


@dataclass(frozen=True)
class Examples:
    """Training ``rows`` with their ``count`` and, if known, the feature vector ``width``.

    ``deal`` returns the rows in a given number of partitions, with deterministic partitioning and
    order. MLlib samples its bins per partition and pairs rows with checkpointed residuals by
    position, so any change in layout, including after an executor loss, would change the trees.
    """

    rows: DataFrame
    width: int | None
    count: int
    deal: Callable[[int], DataFrame]

    @classmethod
    def of(cls, df: DataFrame, learner: Learner) -> Self:
        """Wrap unkeyed rows, using round-robin partitioning because many may be duplicates."""
        columns = [learner.getFeaturesCol(), learner.getLabelCol()]
        width = df.schema[FEATURES].metadata.get("ml_attr", {}).get("num_attrs")

        def repartition_and_sort(num_partitions: int) -> DataFrame:
            return (
                df.select(columns)
                .repartition(num_partitions)
                .sortWithinPartitions(columns)
            )

        return cls(df, width, df.count(), repartition_and_sort)


def boosted_trees(
    label: str = LABEL,
    trees: int = DEFAULT_NUM_TREES,
    depth: int = DEFAULT_MAX_DEPTH,
    seed: int = SEED,
) -> GBTRegressor:
    """Build a gradient-boosted tree regressor with squared loss."""
    return GBTRegressor(
        labelCol=label,
        predictionCol=prediction_column(label),
        maxIter=trees,
        maxDepth=depth,
        maxBins=DEFAULT_MAX_BINS,
        stepSize=DEFAULT_STEP_SIZE,
        seed=seed,
    )


def build_histogram_gbt_regressor(label: str = LABEL, seed: int = SEED) -> GBTRegressor:
    """Build a GBT with the defaults of histogram-based libraries: more trees, bins and leaf rows.

    Those libraries grow trees leaf-wise and MLlib level-wise, so predictions differ somewhat.
    """
    learner = boosted_trees(label, HISTOGRAM_NUM_TREES, seed=seed)
    return learner.setMaxBins(HISTOGRAM_MAX_BINS).setMinInstancesPerNode(
        HISTOGRAM_MIN_LEAF_ROWS
    )


def build_linear_regressor(label: str = LABEL) -> LinearRegression:
    """Build an OLS regressor with an intercept, which ``fit`` solves exactly in one pass."""
    return LinearRegression(labelCol=label, predictionCol=prediction_column(label))


def build_learner(
    name: str, label: str = LABEL, seed: int = SEED, trees: int = DEFAULT_NUM_TREES
) -> Learner:
    """Build one of the ``LEARNERS`` by name. ``trees`` sets the standard GBT's tree count."""
    match name:
        case "gbt":
            return boosted_trees(label, trees, seed=seed)
        case "histogram":
            return build_histogram_gbt_regressor(label, seed)
        case "linear":
            return build_linear_regressor(label)
    raise ValueError(f"unknown learner {name!r}; choose from {', '.join(LEARNERS)}")


def fit(learner: Learner, train: DataFrame | Examples) -> Regressor:
    """Fit a learner to all rows of ``train``.

    Empty input raises an error unless the feature vector width is known. In that case the model
    predicts 0, so a job over an empty period completes with empty reports.
    """
    examples = train if isinstance(train, Examples) else Examples.of(train, learner)
    df = examples.rows
    label = learner.getLabelCol()
    features_col = learner.getFeaturesCol()
    shared_folder(df.sparkSession)
    if examples.count == 0:
        if examples.width is None:
            raise ValueError("there are no rows to learn from")
        log.warning(
            "there are no rows to learn %s from; the model will predict 0", label
        )
        placeholder_rows = [(0.0, Vectors.zeros(examples.width))]
        df = df.sparkSession.createDataFrame(
            placeholder_rows, [label, features_col]
        ).coalesce(1)
    elif isinstance(learner, GBTRegressor):
        df = examples.deal(get_training_partition_count(examples.count))
    if _is_ordinary_least_squares(learner):
        return _solve_least_squares(learner, df)
    return learner.fit(ensure_feature_vectors(df).select(label, features_col))


def fit_gbt(
    train: DataFrame,
    label: str = LABEL,
    trees: int = DEFAULT_NUM_TREES,
    seed: int = SEED,
) -> GBTRegressionModel:
    """Fit the standard GBT regressor on the ``features`` column of ``train``."""
    return fit(boosted_trees(label, trees, seed=seed), train)


def fit_histogram_gbt(
    train: DataFrame, label: str = LABEL, seed: int = SEED
) -> GBTRegressionModel:
    """Fit the histogram GBT regressor on the ``features`` column of ``train``."""
    return fit(build_histogram_gbt_regressor(label, seed), train)


def fit_linear(train: DataFrame, label: str = LABEL) -> LinearRegressionModel:
    """Fit the linear regressor on the ``features`` column of ``train``."""
    return fit(build_linear_regressor(label), train)


def fit_and_score(
    train: DataFrame, test: DataFrame, stages: Sequence[Transformer | Learner]
) -> tuple[PipelineModel, DataFrame]:
    """Fit feature stages followed by a learner. Return the model and ``test`` with predictions."""
    *transformers, learner = stages
    transformed_df = PipelineModel(transformers).transform(train)
    model = PipelineModel([*transformers, fit(learner, transformed_df)])
    return model, model.transform(ensure_feature_vectors(test))


def get_training_partition_count(row_count: int) -> int:
    """Return the GBT partition count, independent of cluster size so models are reproducible."""
    return max(
        math.isqrt(row_count // _MIN_TASK_ROWS), math.ceil(row_count / _MAX_TASK_ROWS)
    )


def _is_ordinary_least_squares(learner: Learner) -> bool:
    if not isinstance(learner, LinearRegression) or learner.getLoss() != "squaredError":
        return False
    return learner.getFitIntercept() and not learner.getRegParam()


def _solve_least_squares(
    learner: LinearRegression, df: DataFrame
) -> LinearRegressionModel:
    """MLlib falls back to slow iteration on collinear features, and stops short of the best fit."""
    col_name = learner.getFeaturesCol()
    features = (
        col_name
        if dict(df.dtypes)[col_name].startswith("array")
        else vector_to_array(col(col_name))
    )
    label = array(col(learner.getLabelCol()).cast("double"))
    coefficients, intercept = compute_moments(df, concat(features, label)).best_fit()
    model = LinearRegressionModel(
        learner._new_java_obj(
            "org.apache.spark.ml.regression.LinearRegressionModel",
            learner.uid,
            Vectors.dense(coefficients),
            intercept,
        )
    )
    return learner._copyValues(model._resetUid(learner.uid))
