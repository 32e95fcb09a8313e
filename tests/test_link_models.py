import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

from linktime.columns import LABEL, PREDICTION
from linktime.learning.features import FEATURES, ensure_feature_vectors
from linktime.learning.learners import fit_gbt
from linktime.learning.per_link import fit_link_models
from linktime.learning.small_booster import LocalGBTRegressor
from linktime.plans.link_models import run_per_link_job
from linktime.queries.inputs import write_link_list_file
from linktime.sources.link_list import scan_link_id_list
from linktime.sources.tables import DataFolder, create_local_dataframe
from tests.comparing import assert_same_rows

FEATURE_NAMES = ["load", "upstream", "constant"]


@pytest.fixture(scope="module")
def windows(spark):
    """Build windows where link 1 has many training rows, link 2 has one, and link 3 is test-only."""
    rng = np.random.default_rng(1)
    rows = [
        (
            1,
            100 * n,
            load**2 + 3 * upstream + rng.random(),
            n % 5 == 0,
            [load, upstream, 7.0],
        )
        for n, (load, upstream) in enumerate(
            rng.integers(0, 6, (900, 2)).astype(float).tolist()
        )
    ]
    rows += [(2, 0, 5.0, False, [1.0] * 3), (2, 100, 9.0, True, [2.0] * 3)]
    rows += [(3, 0, 8.0, True, [1.0] * 3)]
    schema = f"link_id long, window_start long, {LABEL} double, is_test boolean, traffic array<double>"
    return create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="module")
def models(windows):
    return fit_link_models(windows, FEATURE_NAMES)


def test_links_with_one_or_no_training_sample(models):
    predictions_df = models.predictions.where("link_id > 1").select(
        "link_id", PREDICTION
    )
    assert_same_rows(predictions_df, [(2, 5.0), (2, 5.0), (3, None)])


def test_importance_excludes_constant_features(models):
    importance_df = models.importance.select("link_id", "feature", "position")
    assert_same_rows(importance_df, [(1, "load", 1), (1, "upstream", 2)])


def test_no_label_leakage_from_other_links_or_test_rows(windows, models):
    corrupted_label = when(col("is_test") | (col("link_id") != 1), 1e6).otherwise(
        col(LABEL)
    )
    refitted = fit_link_models(
        windows.withColumn(LABEL, corrupted_label), FEATURE_NAMES
    )
    before_df, after_df = (
        result.predictions.where("link_id = 1").drop(LABEL)
        for result in (models, refitted)
    )
    assert_same_rows(after_df, before_df)


def test_model_matches_mllib_with_fewer_distinct_values_than_bins(windows, models):
    """With more distinct values than bins, the two choose different bin edges and trees differ."""
    samples_df = ensure_feature_vectors(
        windows.where("link_id = 1").withColumnRenamed("traffic", FEATURES)
    )
    expected_df = fit_gbt(samples_df.where("NOT is_test")).transform(samples_df)
    assert_same_rows(
        models.predictions.where("link_id = 1"), expected_df.drop(FEATURES)
    )


def test_link_with_many_windows_matches_local_gbt(spark):
    df = spark.range(200_001).selectExpr(
        "1L AS link_id",
        "100 * id AS window_start",
        f"sqrt(id % 977) AS {LABEL}",
        "false AS is_test",
        "array(pow(id % 977, 2)) AS traffic",
    )
    scored_pdf = (
        fit_link_models(df, ["load"]).predictions.toPandas().sort_values("window_start")
    )
    loads = np.arange(200_001.0)[:, None] % 977
    booster = LocalGBTRegressor(
        loads**2, np.sqrt(loads[:, 0]), trees=20, depth=5, bins=32, step=0.1
    )
    assert np.allclose(scored_pdf[PREDICTION], booster.predict(loads**2))


def test_constant_labels_produce_no_splits():
    features = np.random.default_rng(2).random((200, 4))
    booster = LocalGBTRegressor(
        features, np.full(200, 0.1), trees=20, depth=5, bins=32, step=0.1
    )
    assert not booster.gains.any()
    assert booster.predict(features) == pytest.approx(0.1)


def test_job_reports_every_listed_link(spark, medium_dir, tmp_path):
    tables = DataFolder(spark, medium_dir)
    paths = (
        tables.path("link_metadata"),
        tables.path("traversals"),
        write_link_list_file(tables),
    )
    run = run_per_link_job(spark, *paths, 100, str(tmp_path))

    pdf = run.predictions.toPandas()
    train_means = pdf[~pdf.is_test].groupby("link_id")[LABEL].mean()
    test_pdf = pdf[pdf.is_test].dropna(subset=PREDICTION)
    assert 0.17 <= pdf.is_test.mean() <= 0.23
    assert (
        test_pdf.absErr.mean()
        < 0.8 * (test_pdf[LABEL] - test_pdf.link_id.map(train_means)).abs().mean()
    )

    reports = {name: report.toPandas() for name, report in run.reports.items()}
    listed_link_ids = set(scan_link_id_list(spark, paths[2]).toPandas().link_id)
    assert set(reports["skipped"].link_id) == listed_link_ids - set(train_means.index)
    assert set(reports["metrics"].link_id) == set(test_pdf.link_id)
    assert reports["preview"].link_id.value_counts().max() == 50
    assert reports["extreme_errors"].position.max() == 10
    assert np.allclose(reports["importance"].groupby("link_id").importance.sum(), 1)
    assert (tmp_path / "link_stats_5_aggregated_100_seconds").exists()


def test_job_fails_when_link_list_is_missing(spark, small_dir, tmp_path):
    tables = DataFolder(spark, small_dir)
    paths = (
        tables.path("link_metadata"),
        tables.path("traversals"),
        tmp_path / "no list",
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_per_link_job(spark, *paths, 100, str(tmp_path))


def test_local_gbt_builds_histograms_only_for_splittable_nodes(monkeypatch):
    histogram_sizes = []
    original_bincount = np.bincount

    def spy_bincount(values, weights, minlength):
        histogram_sizes.append(minlength)
        return original_bincount(values, weights, minlength)

    features = np.random.default_rng(1).normal(size=(32, 40))
    labels = 1.0 * (features[:, 0] == features[:, 0].max())
    monkeypatch.setattr(np, "bincount", spy_bincount)
    booster = LocalGBTRegressor(features, labels, trees=1, depth=5, bins=32, step=0.1)
    assert booster.predict(features) == pytest.approx(labels)
    assert max(histogram_sizes) == features.size
