"""Check that every query expressible in plain SQL matches the DuckDB result."""

import inspect

import pytest

from linktime.queries.catalog import all_queries
from linktime.settings import MAX_BROADCAST_BYTES, MIN_SPLIT_ROWS
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def check(spark, written_plans):
    def check_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        plans = "".join([*written_plans, get_physical_plan(result_df)])
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)

    return check_query


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases(check, odd_dir, name):
    check(name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "build_training_table",
        "convert_hourly_csv",
        "regression_metrics",
        "turn_travel_times",
    ],
)
def test_matches_sql_on_recorded_traffic(check, small_dir, name):
    check(name, small_dir)


@pytest.mark.parametrize(
    "name",
    [
        "assemble_feature_vectors",
        "bottleneck_links",
        "extract_listed_traversals",
        "extreme_errors_report",
        "rebuild_link_metadata",
        "travel_time_reliability",
        "trip_time_estimates",
    ],
)
def test_matches_sql_with_broadcast_disabled_and_skewed_keys_split(
    check, configure, odd_dir, name
):
    configure({MAX_BROADCAST_BYTES.key: 0, MIN_SPLIT_ROWS.key: 1})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    check(name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "cast_hourly_columns",
        "project_traversals",
        "prediction_errors",
        "window_travel_time",
    ],
)
def test_matches_sql_with_ansi_disabled_in_non_utc_time_zone(
    check, configure, odd_dir, name
):
    configure(
        {
            "spark.sql.ansi.enabled": False,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    check(name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_vehicles",
        "approx_travel_time_quantiles",
        "build_training_table",
        "travel_time_reliability",
    ],
)
def test_traversals_are_scanned_once(
    spark, configure, odd_dir, monkeypatch, written_plans, name
):
    def spy_on(action):
        original_action = getattr(dataframe_cls, action)

        def record_plan_and_run(df):
            written_plans.append(get_physical_plan(df))
            return original_action(df)

        monkeypatch.setattr(dataframe_cls, action, record_plan_and_run)

    dataframe_cls = type(spark.range(0))
    spy_on("count")
    spy_on("collect")
    configure({MIN_SPLIT_ROWS.key: 1})
    QUERIES[name](spark, odd_dir).collect()
    assert "".join(written_plans).count("traversals.parquet") == 1
