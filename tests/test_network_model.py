"""Test the network model job on recorded traffic, evaluated on held-out samples."""

from dataclasses import replace

import numpy as np
import pytest

from linktime.columns import LABEL, PREDICTION, WINDOW_KEY, FeatureSet
from linktime.learning import explain, learners
from linktime.learning.model import WindowModel
from linktime.operators.split import held_out_rows, train_test_split, training_rows
from linktime.plans.data import TrainingData
from linktime.sources.tables import DataFolder
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return DataFolder(spark, medium_dir)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("network"))


def test_shuffle_and_broadcast_attribute_joins_produce_same_model(spark, large_dir):
    """Above 10,000 rows, MLlib computes bins from a sample that depends on partitioning and row order."""
    tables = DataFolder(spark, large_dir)
    learner = learners.boosted_trees(trees=3)
    data = TrainingData.from_traversals(
        tables.traversals, tables.link_metadata, 100, FeatureSet(0)
    )
    shuffled_data = replace(
        data, links=replace(data.links, small_enough_to_broadcast=False)
    )
    models = [
        dataset.fit(learner, dataset.windows) for dataset in (data, shuffled_data)
    ]
    assert data.links.small_enough_to_broadcast and models[0].training_rows > 50_000
    assert_same_rows(*(model.predict(data.samples) for model in models))


def test_loading_incomplete_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        WindowModel.load(spark, tmp_path)
