"""Train one gradient-boosted tree model per link in a single grouped pass.

Link attributes are constant within a link, so its model can only split on the traffic features and
only those are shuffled. A link has at most one sample per window (1,080 per day with 100-second
windows), so each group fits in a single task regardless of traffic volume.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, desc, lit, posexplode

from linktime.columns import LABEL, PREDICTION, WINDOW_KEY
from linktime.functions.text import name_array
from linktime.learning import small_booster
from linktime.learning.learners import (
    DEFAULT_MAX_BINS,
    DEFAULT_MAX_DEPTH,
    DEFAULT_STEP_SIZE,
    DEFAULT_NUM_TREES,
)
from linktime.learning.small_booster import LocalGBTRegressor
from linktime.operators.ranking import top_rows
from linktime.settings import get_parallelism
from linktime.sources.scratch import materialize

# Pickle the booster module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(small_booster)

_PASSTHROUGH_COLUMNS = (*WINDOW_KEY, LABEL, "is_test")

# One row per sample. The first row of each link also holds the model's feature gains.
_FITTED_SCHEMA = (
    f"link_id bigint, window_start bigint, {LABEL} double, is_test boolean, "
    f"{PREDICTION} double, gains array<double>"
)

# Training is expensive relative to input size, so size partitions explicitly, not by Spark's bytes.
_SAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class LinkModels:
    """Predictions and feature importances of the per-link models."""

    # link_id, window_start, travel_time, is_test, Predictedtravel_time
    predictions: DataFrame
    # link_id, feature, importance, position
    importance: DataFrame


def fit_link_models(windows: DataFrame, feature_names: Sequence[str]) -> LinkModels:
    """Fit a model on each link's training windows and predict all of that link's windows.

    ``windows`` must contain the window key, the label, ``is_test`` and a ``traffic`` feature array
    matching ``feature_names``. Links without training windows get null predictions.
    """
    windows = materialize(
        windows.select(*_PASSTHROUGH_COLUMNS, "traffic"), "link-samples"
    )
    num_partitions = max(
        get_parallelism(windows.sparkSession), windows.count() // _SAMPLES_PER_TASK
    )
    by_link = windows.repartition(num_partitions, "link_id").groupBy("link_id")
    fitted = materialize(
        by_link.applyInArrow(_make_link_fit_function(), _FITTED_SCHEMA), "link-models"
    )
    return LinkModels(
        fitted.drop("gains"), _compute_feature_importance(fitted, feature_names)
    )


def _make_link_fit_function() -> Callable[[pa.Table], pa.Table]:
    def fit_link(samples: pa.Table) -> pa.Table:
        samples = samples.sort_by("window_start")
        features = np.asarray(samples["traffic"].combine_chunks().flatten()).reshape(
            len(samples), -1
        )
        is_train = ~samples["is_test"].to_numpy()
        predictions = [None] * len(samples)
        gains = [None] * len(samples)
        if is_train.any():
            labels = samples[LABEL].to_numpy()[is_train]
            booster = LocalGBTRegressor(
                features[is_train],
                labels,
                DEFAULT_NUM_TREES,
                DEFAULT_MAX_DEPTH,
                DEFAULT_MAX_BINS,
                DEFAULT_STEP_SIZE,
            )
            predictions, gains[0] = booster.predict(features), booster.gains
        return (
            samples.select(_PASSTHROUGH_COLUMNS)
            .append_column(PREDICTION, pa.array(predictions, pa.float64()))
            .append_column("gains", pa.array(gains, pa.list_(pa.float64())))
        )

    return fit_link


def _compute_feature_importance(
    fitted: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    total_gain = aggregate("gains", lit(0.0), lambda acc, gain: acc + gain)
    gains = (
        fitted.filter(col("gains").isNotNull())
        .withColumn("total", total_gain)
        .select("link_id", "total", posexplode("gains").alias("index", "gain"))
        .filter(col("gain") > 0)
    )
    return top_rows(
        gains, [desc("gain"), "index"], len(feature_names), by=["link_id"]
    ).select(
        "link_id",
        name_array(feature_names)[col("index")].alias("feature"),
        (col("gain") / col("total")).alias("importance"),
        "position",
    )
