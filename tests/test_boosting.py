"""Tests comparing boosting on separate traffic and link features to MLlib on assembled samples."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from linktime.columns import FeatureSet
from linktime.learning import boosting, explain, learners
from linktime.learning.model import WindowModel
from linktime.plans.data import TrainingData
from linktime.settings import MAX_ASSEMBLED_ROWS
from tests import building
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def data(spark):
    return TrainingData.from_traversals(
        *building.make_training_tables(spark), 100, FeatureSet(0)
    )


def fit_without_mllib(data, learner, configure):
    configure({MAX_ASSEMBLED_ROWS.key: "0"})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(GBTRegressor, "fit", None)
        return data.fit(learner, data.windows)


def assert_same_model(data, actual, expected):
    assert_same_rows(actual.predict(data.samples), expected.predict(data.samples))
    gains = [
        sorted(
            node.gain
            for node in explain.load_tree_nodes(model.regressor)
            if node.left >= 0
        )
        for model in (actual, expected)
    ]
    assert gains[0] == pytest.approx(gains[1])


def test_large_fit_matches_mllib_without_assembling_samples(
    spark, data, configure, tmp_path
):
    learner = learners.boosted_trees(trees=5)
    expected = data.fit(learner, data.windows)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    model_path = fit_without_mllib(data, learner, configure).save(
        spark, tmp_path / "model"
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert_same_model(data, WindowModel.load(spark, model_path), expected)


def test_trees_are_independent_of_partitioning_block_size_and_lineage(
    data, configure, monkeypatch
):
    learner = learners.boosted_trees(trees=4, depth=2)
    expected = fit_without_mllib(data, learner, configure)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 100)
    monkeypatch.setattr(boosting, "_MAX_DIRECT_TASKS", 3)
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 3)
    actual = fit_without_mllib(
        replace(data, windows=data.windows.repartition(3)), learner, configure
    )
    assert explain.load_tree_nodes(actual.regressor) == explain.load_tree_nodes(
        expected.regressor
    )


def test_root_sample_counts_are_computed_only_for_first_tree(
    data, configure, monkeypatch
):
    root_histogram_rows = []
    original_histograms = boosting._histograms

    def spy_histograms(blocks, splits, *args, **kwargs):
        histograms = original_histograms(blocks, splits, *args, **kwargs)
        root_histogram_rows.extend([] if splits else map(len, histograms.values()))
        return histograms

    monkeypatch.setattr(boosting, "_histograms", spy_histograms)
    fit_without_mllib(
        data, learners.build_histogram_gbt_regressor().setMaxIter(3), configure
    )
    assert root_histogram_rows == [2, 1, 1]


def test_constant_labels_produce_no_splits(data, configure):
    constant_data = replace(
        data, windows=data.windows.withColumn("travel_time", data.windows.link_id * 0.0)
    )
    model = fit_without_mllib(
        constant_data, learners.boosted_trees(trees=2), configure
    ).regressor
    assert model.totalNumNodes == 2 and not np.any(model.featureImportances.toArray())


def test_can_fit_rejects_unsupported_learners(spark):
    unsupported_learners = [
        learners.build_linear_regressor(),
        learners.boosted_trees().setLossType("absolute"),
        learners.boosted_trees().setSubsamplingRate(0.5),
        learners.boosted_trees().setMaxBins(257),
    ]
    assert not any(map(boosting.can_fit, unsupported_learners))
