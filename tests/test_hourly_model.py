import numpy as np
import pytest

from linktime.columns import HOURLY_FEATURES, HOURLY_LABEL, HOURLY_PREDICTION
from linktime.learning import learners
from linktime.learning.clustering import cluster_profiles
from linktime.learning.features import assemble_features
from linktime.learning.volume_delay import calibrate_volume_delay
from linktime.operators.hourly import select_trainable_rows
from linktime.plans import hourly_model
from linktime.queries import hourly
from linktime.sources.tables import DataFolder, create_local_dataframe
from tests.comparing import assert_same_rows, relative_mae


def build_design_matrix(pdf, normalize=False):
    features = pdf[list(HOURLY_FEATURES)].to_numpy(float)
    if normalize:
        norms = np.linalg.norm(features, axis=1, keepdims=True)
        features = features / np.where(norms > 0, norms, 1)
    return np.column_stack([features, np.ones(len(pdf))])


@pytest.mark.parametrize(
    ("file_format", "normalize"), [("csv", False), ("parquet", True)]
)
def test_linear_model_matches_least_squares_on_training_rows(
    spark, odd_dir, file_format, normalize
):
    tables = DataFolder(spark, odd_dir)
    path = (
        hourly.write_hourly_csv_file(tables)
        if file_format == "csv"
        else tables.path("hourly_typed")
    )
    run = hourly_model.run_hourly_job(spark, path, file_format, normalize=normalize)

    pdf = run.predictions.toPandas()
    design = build_design_matrix(pdf, normalize)
    is_train = ~pdf.is_test
    expected = (
        design @ np.linalg.lstsq(design[is_train], pdf[HOURLY_LABEL][is_train])[0]
    )
    assert pdf[HOURLY_PREDICTION].to_numpy() == pytest.approx(expected, abs=1e-3)

    counts = run.reports["row_counts"].first()
    residuals = (pdf[HOURLY_LABEL] - expected)[~is_train]
    assert counts.dropped_rows == counts.input_rows - len(pdf) > 0
    assert run.reports["metrics"].first().rmse == pytest.approx(
        np.sqrt(np.mean(residuals**2))
    )


def test_gbt_is_accurate_and_reports_all_five_features(spark, medium_dir):
    path = DataFolder(spark, medium_dir).path("hourly_typed")
    run = hourly_model.run_hourly_job(spark, path, "parquet", learner="gbt")
    pdf = run.predictions.toPandas()
    assert 0.17 <= pdf.is_test.mean() <= 0.23
    assert relative_mae(pdf, HOURLY_LABEL, HOURLY_PREDICTION) < 0.35
    assert run.model.stages[-1].getNumTrees == 50
    assert (
        tuple(row.feature for row in run.reports["importance"].collect())
        == HOURLY_FEATURES
    )
    assert run.reports["input_preview"].count() == run.reports["preview"].count() == 100


@pytest.mark.parametrize(
    ("fit", "trees"), [(learners.fit_gbt, 20), (learners.fit_histogram_gbt, 100)]
)
def test_each_booster_fits_assembled_rows(spark, medium_dir, fit, trees):
    split_df = hourly_model.split_hourly_rows(
        DataFolder(spark, medium_dir).hourly_typed
    )
    assembled_df = assemble_features(split_df, HOURLY_FEATURES)
    model = fit(assembled_df.where("NOT is_test"), HOURLY_LABEL)
    scored_pdf = model.transform(assembled_df).drop("features").toPandas()
    assert model.getNumTrees == trees
    assert relative_mae(scored_pdf, HOURLY_LABEL, HOURLY_PREDICTION) < 0.35


def test_histogram_booster_default_hyperparameters():
    booster = learners.build_learner("histogram")
    assert (booster.getMaxIter(), booster.getMaxBins(), booster.getStepSize()) == (
        100,
        255,
        0.1,
    )
    assert (2 ** booster.getMaxDepth(), booster.getMinInstancesPerNode()) == (32, 20)


def test_coefficients_use_original_feature_scales(spark, odd_dir):
    hourly_df = DataFolder(spark, odd_dir).hourly_typed
    pdf = select_trainable_rows(hourly_df).toPandas()
    expected = np.linalg.lstsq(build_design_matrix(pdf), pdf[HOURLY_LABEL])[0].tolist()
    assert_same_rows(
        hourly_model.hourly_linear_coefficients(hourly_df),
        zip([*HOURLY_FEATURES, "intercept"], range(6), expected, strict=True),
    )
    assert hourly_model.hourly_linear_coefficients(hourly_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        "SELECT link, hour, length, 13.89D AS freespeed, capacity, volume, traveltime FROM {rows}",
        "SELECT link, hour, length, freespeed, 7 * length capacity, volume, traveltime FROM {rows}",
        "SELECT * FROM {rows} ORDER BY ALL LIMIT 3",
    ],
    ids=["a constant feature", "collinear features", "fewer rows than features"],
)
def test_finds_least_squares_solution_for_rank_deficient_input(spark, odd_dir, change):
    df = spark.sql(
        change, rows=select_trainable_rows(DataFolder(spark, odd_dir).hourly_typed)
    )
    pdf, coefficients = df.toPandas(), np.zeros(6)
    for term in hourly_model.hourly_linear_coefficients(df).collect():
        coefficients[term.position] = term.coefficient
    design = build_design_matrix(pdf)
    expected = design @ np.linalg.lstsq(design, pdf[HOURLY_LABEL])[0]
    assert design @ coefficients == pytest.approx(expected, abs=1e-3)


def test_rejects_unknown_formats_and_learners(spark, odd_dir):
    path = DataFolder(spark, odd_dir).path("hourly_typed")
    with pytest.raises(ValueError, match="unknown format"):
        hourly_model.run_hourly_job(spark, path, "xml")
    with pytest.raises(ValueError, match="unknown learner"):
        hourly_model.run_hourly_job(spark, path, "parquet", learner="forest")


def test_links_are_clustered_by_profile_similarity(spark, medium_dir):
    pdf = hourly.cluster_link_profiles(spark, medium_dir).toPandas()
    profiles = np.stack(pdf.profile)
    cluster_ids = pdf.cluster_id.to_numpy()
    assert profiles.shape[1] == 30 and set(cluster_ids) == set(range(8))

    centroids = np.stack(
        [profiles[cluster_ids == cluster].mean(0) for cluster in range(8)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(cluster_ids)), cluster_ids]
    )
    assert (distances.argmin(1) == cluster_ids).mean() >= 0.9
    assert (pdf.distance**2).sum() < 0.6 * ((profiles - profiles.mean(0)) ** 2).sum()


def test_each_distinct_profile_gets_a_cluster_when_fewer_than_k(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 1.0]), (3, [1.0, 2.0])]
    clustered_df = cluster_profiles(
        create_local_dataframe(spark, rows, "link bigint, profile array<double>")
    )
    assert_same_rows(
        clustered_df.drop("profile"), [(1, 1, 0.0), (2, 0, 0.0), (3, 1, 0.0)]
    )


def test_no_cluster_is_empty_when_most_profiles_are_identical(spark):
    profiles_df = spark.range(3000).selectExpr(
        "id AS link", "array(1 + least(id, 8) * 1e-9D) profile"
    )
    clusters_pdf = (
        cluster_profiles(profiles_df)
        .select("profile", "cluster_id")
        .distinct()
        .toPandas()
    )
    assert len(clusters_pdf) == 9 and set(clusters_pdf.cluster_id) == set(range(8))


def test_calibrated_curve_is_no_worse_than_grid_search(spark, medium_dir):
    pdf = DataFolder(spark, medium_dir).hourly_typed.toPandas()
    pdf = pdf[
        (pdf[[HOURLY_LABEL, "length", "capacity"]] > 0).all(axis=1) & (pdf.volume >= 0)
    ]
    curves = hourly.calibrate_volume_delay(spark, medium_dir).collect()
    assert {curve.freespeed for curve in curves} == set(
        pdf.freespeed[pdf.freespeed > 0]
    )
    for curve in curves:
        group = pdf[pdf.freespeed == curve.freespeed]
        free_flow = (group.length / group.freespeed).values
        vc_ratio = (group.volume / group.capacity).values
        delay = group[HOURLY_LABEL].values - free_flow
        basis = free_flow * vc_ratio ** np.linspace(1, 10, 901)[:, None]
        grid_fits = (basis @ delay / (basis**2).sum(1)).clip(0)[:, None] * basis
        fitted = curve.alpha * vc_ratio**curve.beta
        standard_bpr = 0.15 * vc_ratio**4
        rmse = np.sqrt(
            (
                (delay - [free_flow * fitted, free_flow * standard_bpr, *grid_fits])
                ** 2
            ).mean(1)
        )
        assert (curve.row_count, *curve[-2:]) == pytest.approx((len(group), *rmse[:2]))
        assert curve.rmse <= rmse.min() + 1e-9


def test_calibration_recovers_exact_curve_and_fits_zero_alpha_without_delay(spark):
    rows = [
        (10, volume, 10 * (1 + 0.7 * (volume / 50) ** 2.3456)) for volume in range(120)
    ]
    rows += [(20, 0, 8), (25, 50, 3), (0, 1, 1), (30, None, 1)]
    df = create_local_dataframe(
        spark, rows, "freespeed double, volume double, traveltime double"
    )
    curves_df = calibrate_volume_delay(
        df.selectExpr("*", "100D AS length", "50D AS capacity")
    )
    exact, zero_volume, negative_delay = sorted(
        curves_df.drop("textbook_rmse").collect()
    )
    assert exact == pytest.approx((10, 120, 0.7, 2.3456, 0), abs=1e-4)
    assert (zero_volume, negative_delay) == ((20, 1, 0, 1, 3), (25, 1, 0, 1, 1))
