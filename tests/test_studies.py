"""Test studies, forecasts and scenarios on all samples, using few feature levels for speed."""

from dataclasses import replace

import numpy as np
import pytest

from linktime.columns import LABEL, PREDICTION, WINDOW_KEY, FeatureSet
from linktime.operators.evaluation import regression_metrics
from linktime.operators.split import held_out_rows, three_way_split
from linktime.plans import link_models
from linktime.plans.data import TrainingData
from linktime.queries import models
from linktime.sources.tables import DataFolder
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return DataFolder(spark, medium_dir)


@pytest.fixture(scope="module")
def data(tables):
    return TrainingData.from_traversals(
        tables.traversals, tables.link_metadata, 100, FeatureSet(0)
    )


def test_five_fold_cross_validation_beats_mean_baseline_on_unseen_links(
    spark, large_dir
):
    predictions_pdf = models.cross_validate_unseen_links(spark, large_dir).toPandas()
    fold_fractions = (
        predictions_pdf.groupby("fold").link_id.nunique()
        / predictions_pdf.link_id.nunique()
    )
    assert predictions_pdf.link_id.nunique() > 1000 and list(
        fold_fractions.index
    ) == list(range(5))
    assert fold_fractions.between(0.05, 0.4).all()
    baseline_mae = (predictions_pdf[LABEL] - predictions_pdf[LABEL].mean()).abs().mean()
    assert (
        predictions_pdf[LABEL] - predictions_pdf[PREDICTION]
    ).abs().mean() < 0.8 * baseline_mae


def test_narrowed_selects_requested_features(tables, data):
    wide_data = TrainingData.from_traversals(
        tables.traversals, tables.link_metadata, 100, FeatureSet(2)
    )
    assert wide_data.narrowed(data.features).samples.exceptAll(data.samples).isEmpty()


def test_network_and_per_link_models_are_compared_on_same_windows(tables, data):
    links_df = (
        tables.traversals.groupBy("link_id")
        .count()
        .where("count > 300")
        .select("link_id")
    )
    run = link_models.network_versus_per_link_models(data, links_df)
    expected_df = data.samples.join(links_df, "link_id").select(*WINDOW_KEY, LABEL)
    assert_same_rows(run.predictions.dropna().select(expected_df.columns), expected_df)
    for row in run.reports["comparison"].collect():
        assert row[f"{row.better}_rmse"] == min(row.network_rmse, row.link_rmse)


def test_scenario_time_is_null_only_for_closed_links(spark, small_dir):
    links = models.what_if_road_changes(spark, small_dir).collect()
    assert len(links) == len({row.link_id for row in links})
    assert {"closed", "lanes_changed"} <= {row.effect for row in links}
    for row in (row for row in links if row.baseline_time is not None):
        assert (row.scenario_time is None) == (row.effect == "closed")
        assert row.effect != "none" or row.time_change == 0
