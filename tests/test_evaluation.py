import math

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col

from linktime.columns import LABEL, PREDICTION
from linktime.operators import distributions, evaluation, prediction_log
from linktime.sources.tables import DataFolder, create_local_dataframe
from tests.comparing import assert_same_rows, get_physical_plan


def make_predictions_df(spark, pairs):
    rows = [
        (1, 100 * n, label, prediction) for n, (label, prediction) in enumerate(pairs)
    ]
    schema = f"link_id bigint, window_start bigint, {LABEL} double, {PREDICTION} double"
    return create_local_dataframe(spark, rows, schema)


def assert_near_quantile(values, estimate, quantile):
    """Assert that the estimate is one of the values, with a rank error within 0.2% plus one row."""
    values = np.sort(values)
    min_rank = values.searchsorted(estimate) + 1
    max_rank = values.searchsorted(estimate, "right")
    tolerance = 0.002 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


@pytest.fixture(scope="module")
def log(spark, medium_dir):
    return DataFolder(spark, medium_dir).past_predictions


def test_errors_and_metrics_match_hand_computed_values(spark):
    df = make_predictions_df(
        spark, [(10, 8), (20, 25), (0, 1), (30, 30), (None, 1), (5, math.nan)]
    )
    assert_same_rows(
        evaluation.with_errors(df).select("absErr", "percentErr"),
        [
            (2.0, 20.0),
            (5.0, -25.0),
            (1.0, None),
            (0.0, 0.0),
            (None, None),
            (math.nan, math.nan),
        ],
    )
    assert_same_rows(
        evaluation.regression_metrics(df), [(4, 7.5, math.sqrt(7.5), 2.0, 0.94)]
    )


def test_undefined_metrics_are_null(spark):
    assert (
        evaluation.regression_metrics(make_predictions_df(spark, [(0.1, 1), (0.1, 2)]))
        .first()
        .r2
        is None
    )
    assert evaluation.regression_metrics(make_predictions_df(spark, [])).first() == (
        0,
        None,
        None,
        None,
        None,
    )


def test_metrics_match_mllib(log):
    metrics = evaluation.regression_metrics(log).first()
    for name in ("mse", "rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(
            labelCol=LABEL, predictionCol=PREDICTION, metricName=name
        )
        assert metrics[name] == pytest.approx(
            evaluator.evaluate(evaluation.filter_scorable(log))
        )


@pytest.mark.parametrize(
    ("ranking", "window_starts"),
    [
        ("largest_abs", [100, 0, 400]),
        ("smallest_abs", [300, 200, 0]),
        ("highest_percent", [0, 400, 300]),
        ("lowest_percent", [200, 100, 300]),
        ("lowest_defined_percent", [100, 300, 0]),
    ],
)
def test_rankings_order_ties_and_null_errors(spark, ranking, window_starts):
    errors_df = evaluation.with_errors(
        make_predictions_df(spark, [(10, 8), (20, 25), (0, 1), (30, 30), (10, 8)])
    )
    ranked_df = evaluation.ranked_errors(errors_df, ranking, k=3)
    extremes_df = evaluation.extreme_errors(errors_df, k=3).where(
        col("list_name") == ranking
    )
    for top_k_df in (ranked_df, extremes_df):
        assert_same_rows(
            top_k_df.select("position", "window_start"), enumerate(window_starts, 1)
        )


def test_top_k_prefilter_prunes_rows_without_changing_rankings(log):
    errors_df = prediction_log.logged_errors(log)
    group_columns = ["model_name"]
    candidates_df = evaluation.prefilter_top_k_candidates(errors_df, group_columns)
    assert candidates_df.count() < errors_df.count() / 10
    assert_same_rows(
        *(
            evaluation.extreme_errors(df, by=group_columns)
            for df in (candidates_df, errors_df)
        )
    )


def test_top_k_limit_is_applied_before_shuffle(log):
    errors_df = prediction_log.logged_errors(log)
    assert "TakeOrderedAndProject" in get_physical_plan(
        evaluation.largest_absolute_errors(errors_df)
    )
    assert "10, Partial" in get_physical_plan(
        evaluation.largest_absolute_errors(errors_df, by=["link_id"])
    )


def test_approx_error_quantiles_are_within_tolerance(log):
    errors_pdf = prediction_log.logged_errors(log).drop("scored_at").toPandas()
    estimates = prediction_log.approx_error_quantiles(log).collect()
    assert len(estimates) == errors_pdf.model_name.nunique() * 2 * 7
    for row in estimates:
        values = errors_pdf[errors_pdf.model_name == row.model_name][
            row.measure
        ].dropna()
        assert row.value_count == len(values)
        assert_near_quantile(values, row.error_value, row.percentile / 100)


@pytest.mark.parametrize("links", [1, 40, 1500])
def test_bootstrap_matches_numpy_resampling_and_is_deterministic(spark, links):
    rng = np.random.default_rng(links)
    row_counts = rng.integers(1, 6, links)
    errors = rng.exponential(5, links)
    log_df = create_local_dataframe(
        spark,
        [
            ("m", link, 0.0, errors[link])
            for link in range(links)
            for _ in range(row_counts[link])
        ],
        f"model_name string, link_id bigint, {LABEL} double, {PREDICTION} double",
    )
    sampled_links = rng.integers(0, links, (5000, links))
    resampled_maes = (row_counts * errors)[sampled_links].sum(1) / row_counts[
        sampled_links
    ].sum(1)
    low_min, low_max, high_min, high_max = np.quantile(
        resampled_maes, [0.005, 0.06, 0.94, 0.995]
    )

    (interval,) = prediction_log.bootstrap_error_intervals(log_df).collect()
    assert interval.link_count == links
    assert interval.mae == pytest.approx(np.average(errors, weights=row_counts))
    assert low_min - 1e-9 <= interval.mae_low <= low_max + 1e-9
    assert high_min - 1e-9 <= interval.mae_high <= high_max + 1e-9
    assert_same_rows(
        prediction_log.bootstrap_error_intervals(log_df.repartition(3)), [interval]
    )


class TestSketchesOfTraffic:
    @pytest.fixture
    def traversals(self, spark):
        return spark.range(60_000).selectExpr(
            "if(id % 3 = 0, 0, id % 40) AS link_id",
            "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id % 29989) END vehicle_id",
            "if(id % 97 = 0, double('NaN'), id / 5) AS leave_time",
            "if(id % 89 = 0, NULL, pmod(hash(id), 40000) / 4) AS travel_time",
        )

    @staticmethod
    def scopes(pdf):
        pdf = pdf.dropna()
        keys = {
            "link": pdf.link_id,
            "hour": pdf.leave_time // 3600,
            "network": pdf.link_id * 0,
        }
        return {
            (scope, int(key)): group
            for scope in keys
            for key, group in pdf.groupby(keys[scope])
        }

    def test_travel_time_quantiles(self, traversals):
        scopes = self.scopes(traversals.drop("vehicle_id").toPandas())
        for row in distributions.approx_travel_time_quantiles(traversals).collect():
            times = scopes.pop((row.scope, row.scope_id)).travel_time
            assert row.traversal_count == len(times)
            for percentile in (50, 90, 99):
                assert_near_quantile(times, row[f"p{percentile}"], percentile / 100)
        assert not scopes

    def test_distinct_vehicle_counts_ignore_duplicates(self, traversals):
        scopes = self.scopes(traversals.drop("travel_time").toPandas())
        counts_df = distributions.approx_distinct_vehicles(traversals)
        for row in counts_df.collect():
            vehicles = (
                scopes.pop((row.scope, row.scope_id))
                .query("vehicle_id != ''")
                .vehicle_id
            )
            assert row.traversal_count == len(vehicles)
            assert row.vehicle_count == pytest.approx(vehicles.nunique(), rel=0.04)
        assert not scopes
        union_counts_df = distributions.approx_distinct_vehicles(
            traversals.union(traversals).repartition(3)
        )
        assert_same_rows(
            union_counts_df.drop("traversal_count"), counts_df.drop("traversal_count")
        )
