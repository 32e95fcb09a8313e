"""Large jobs bin their samples once, and still give what separate fits and MLlib's passes give."""

from contextlib import contextmanager
from dataclasses import replace
from unittest import mock

import pytest

from linktime.columns import LABEL, PREDICTION, FeatureSet
from linktime.learning import boosting
from linktime.learning.halves import BinnedSamples
from linktime.learning.learners import boosted_trees
from linktime.learning.model import WindowModel
from linktime.operators import split
from linktime.operators.windows import window_feature_stats
from linktime.plans.data import TrainingData
from linktime.settings import MAX_ASSEMBLED_ROWS, MAX_BROADCAST_BYTES
from linktime.sources.versioned import Delivery
from linktime.streaming.windows import LiveWindowScores
from tests import building
from tests.comparing import assert_same_rows

FEATURES = FeatureSet(0)


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    configure({MAX_ASSEMBLED_ROWS.key: "0", MAX_BROADCAST_BYTES.key: "0"})
    monkeypatch.setattr(boosting, "_EDGE_SAMPLES", 0)


@pytest.fixture(scope="module")
def data(spark):
    roads = TrainingData.from_traversals(
        *building.make_training_tables(spark), 100, FEATURES
    )
    return replace(roads, links=replace(roads.links, small_enough_to_broadcast=False))


@pytest.fixture(autouse=True)
def two_trees(monkeypatch):
    for module in ("learning.learners", "plans.studies", "plans.forecast"):
        monkeypatch.setattr(f"linktime.{module}.boosted_trees", short_booster)


def short_booster(*settings, **named):
    return boosted_trees(*settings, **named).setMaxIter(2)


@contextmanager
def binning(times):
    """Samples must be binned and shuffled so often, and never be put together for a prediction."""
    with (
        mock.patch.object(BinnedSamples, "of", wraps=BinnedSamples.of) as binned,
        mock.patch.object(WindowModel, "predict", None),
        mock.patch(
            "pyspark.ml.regression.GBTRegressionModel.evaluateEachIteration", None
        ),
    ):
        yield binned
    assert binned.call_count == times


def reference_predictions(data, windows, learner):
    model = data.fit(learner, split.training_rows(windows))
    rows = model.predict(data.links.assemble(windows)).toPandas()
    return rows.assign(miss=rows[LABEL] - rows[PREDICTION])


def rmse(rows):
    return (rows.miss**2).mean() ** 0.5


def reference_error_metrics(data):
    rows = reference_predictions(
        data, split.train_test_split(data.windows), short_booster()
    )
    tested = rows[rows.is_test]
    mean = rows[~rows.is_test][LABEL].mean()
    return (
        len(rows),
        rmse(tested),
        tested.miss.abs().mean(),
        (tested[LABEL] - mean).abs().mean(),
    )


def test_a_statistic_with_two_names_is_stored_once(spark, data):
    expected = window_feature_stats(
        building.make_training_tables(spark)[0], 100, FEATURES.levels
    )
    assert data.stats.columns == expected.columns
    assert_same_rows(data.stats, expected)
    assert (
        "mean_vehicles_on_road"
        not in spark.read.parquet(*data.stats.inputFiles()).columns
    )


def test_live_batches_are_scored_from_bins(spark, data, tmp_path):
    traversals, metadata = building.make_training_tables(spark)
    model = data.fit(short_booster(), data.windows)
    saved = model.save(spark, tmp_path / "model")
    table = LiveWindowScores(
        spark, tmp_path / "live", saved, metadata.where("link_id != 1")
    )
    with binning(2):
        for number, part in enumerate(
            ["vehicles_on_road < 3", "vehicles_on_road >= 3"]
        ):
            table.apply(traversals.where(part), Delivery("roads", number))
    assert_same_rows(table.read(), model.predict(data.samples.where("link_id != 1")))
