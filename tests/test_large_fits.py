"""Tests for the jobs' large-table code path, with broadcasting and MLlib GBT fitting disabled."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from linktime.columns import LABEL, PREDICTION, WINDOW_KEY, FeatureSet
from linktime.learning import explain, learners
from linktime.plans import link_models
from linktime.plans.data import TrainingData, export_window_stats
from linktime.settings import MAX_ASSEMBLED_ROWS, MAX_BROADCAST_BYTES
from linktime.sources.tables import create_local_dataframe
from linktime.streaming.replay import replay_as_stream
from linktime.streaming.windows import LiveWindowScores
from tests import building
from tests.comparing import assert_same_rows

FEATURES = FeatureSet(0)


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    configure({MAX_ASSEMBLED_ROWS.key: "0", MAX_BROADCAST_BYTES.key: "0"})
    monkeypatch.setattr(GBTRegressor, "fit", None)


@pytest.fixture(scope="module")
def paths(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("roads")
    traversals_df, metadata_df = building.make_training_tables(spark)
    traversals_df.write.parquet(f"{data_dir}/traversals")
    metadata_df.where("link_id != 1").write.parquet(f"{data_dir}/metadata")
    return f"{data_dir}/metadata", f"{data_dir}/traversals"


@pytest.fixture(scope="module")
def tables(spark, paths):
    return [spark.read.parquet(path) for path in reversed(paths)]


@pytest.fixture(scope="module")
def data(tables):
    return TrainingData.from_traversals(*tables, 100, FEATURES)


def test_tree_gains_sum_to_squared_error_reduction(data):
    model = data.fit(
        learners.build_histogram_gbt_regressor().setMaxIter(1), data.windows
    )
    importance_pdf = explain.gain_and_split_importance(
        model.regressor, FEATURES.names
    ).toPandas()
    pdf = model.predict(data.samples).toPandas()
    sse = ((pdf[LABEL] - pdf[PREDICTION]) ** 2).sum()
    assert importance_pdf.gain.sum() == pytest.approx(
        pdf[LABEL].var(ddof=0) * len(pdf) - sse
    )
    assert importance_pdf.splits.sum() == pdf[PREDICTION].nunique() - 1


def test_resuming_from_stored_stats_produces_same_trees_as_full_run(
    spark, paths, data, tmp_path, monkeypatch
):
    export_window_stats(spark, paths[1], 100, str(tmp_path), FEATURES.levels)
    monkeypatch.delattr("linktime.plans.data.scan_traversals")
    resumed = TrainingData.from_paths(
        spark, *paths, 100, str(tmp_path), FEATURES, "resume"
    )
    models = [
        dataset.fit(learners.boosted_trees(trees=2), dataset.windows)
        for dataset in (data, resumed)
    ]
    assert explain.load_tree_nodes(models[0].regressor) == explain.load_tree_nodes(
        models[1].regressor
    )


def test_model_comparison_covers_all_windows_of_listed_links(spark, data):
    links_df = create_local_dataframe(spark, [(5,), (6,)], "link_id bigint")
    run = link_models.network_versus_per_link_models(data, links_df)
    expected_df = data.samples.join(links_df, "link_id").select(*WINDOW_KEY, LABEL)
    assert_same_rows(run.predictions.dropna().select(expected_df.columns), expected_df)


def test_importances_sum_to_one_and_exclude_constant_features(data):
    booster = data.fit(learners.boosted_trees(trees=2), data.windows).regressor
    importance_pdf = explain.gbt_feature_importance(booster, FEATURES.names).toPandas()
    assert importance_pdf.importance.sum() == pytest.approx(1)
    assert importance_pdf.feature[0] == "length" and "free_speed" not in set(
        importance_pdf.feature
    )


def test_streaming_predictions_match_batch(spark, paths, tables, data, tmp_path):
    model = data.fit(learners.boosted_trees(trees=2), data.windows)
    model_path = model.save(spark, tmp_path / "model")
    table = LiveWindowScores(spark, tmp_path / "live", model_path, tables[1])
    assert_same_rows(
        replay_as_stream(table, paths[1], batches=2), model.predict(data.samples)
    )
