"""Test queries on a small synthetic dataset against hand-computed results.

Links 1, 2 and 3 are consecutive, and link 4 is disconnected. Each has a free-flow travel time of ten
seconds, except link 3, which has no known speed and no traffic. Link 9 has traffic but no metadata.
"""

import math
from datetime import UTC, datetime

import pytest

from linktime import columns, schemas
from linktime.queries.catalog import all_queries
from linktime.sources.tables import create_local_dataframe
from tests import building
from tests.building import make_crossing
from tests.comparing import assert_same_rows

TRAVERSALS = [
    make_crossing(1, 0, 20, "a", vehicles_on_road=1),
    make_crossing(2, 20, 60, "a", vehicles_on_road=4),
    make_crossing(1, 90, 130, "b", vehicles_on_road=3),
    make_crossing(2, 130, 150, "b", vehicles_on_road=4),
    make_crossing(4, 3600, 3605, "a", vehicles_on_road=None),
    make_crossing(9, 0, 7, None) | {"leave_time": math.nan},
]

EMPTY_LEVEL = {
    columns.level_column(2, statistic, "Lanes", "InLinks"): (
        0 if statistic == "Total" else None
    )
    for statistic in columns.LEVEL_STAT_NAMES
}
LINKS = {
    1: {
        "lanes": 2,
        "L1_TotalFlowCapacity_OutLinks": 3,
        "L1_TotalFlowCapacity_InLinks": 2,
    },
    2: {"L1_MinLength_OutLinks": 5},
    3: {"free_speed": None, "L5_StdCapacity_InLinks": math.nan},
    4: EMPTY_LEVEL,
}

# Fields: link, window, model, label, prediction, minute of the scoring timestamp.
PREDICTIONS = [
    (1, 0, "x", 20, 10, 0),
    (1, 0, "x", 20, 19, 1),
    (1, 0, "y", 20, 23, 0),
    (2, 3600, "x", 40, 44, 0),
    (2, 3600, "y", 40, 36, 0),
    (9, 0, "y", 7, 7, 0),
]

# Query name -> (filter predicate, expected rows).
EXPECTED = {
    "audit_neighbourhood_stats": (
        "true",
        [
            (2, "OutLinks", 1, "Length", "inconsistent"),
            (3, "InLinks", 5, "Capacity", "missing"),
            (4, "InLinks", 2, "Lanes", "empty"),
        ],
    ),
    "bottleneck_links": ("true", [(1, 1, 2, 40.0, 1.5), (2, 2, 2, 40.0, 1.0)]),
    "compare_hourly_runs": (
        "true",
        [(1, 0, 25.0, 50.0, 2.0), (2, 1, 9.0, None, None), (3, 7, None, 120.0, None)],
    ),
    "compare_models_paired": ("true", [("x", "y", 2, 2.5, 3.5, 1, 0, 1)]),
    "congestion_clusters": ("true", [(0, 1, 1, 2), (0, 2, 1, 2)]),
    "errors_by_road_and_hour": (
        "model_name = 'y'",
        [
            ("y", "lanes", 2.0, 1, 20.0, 23.0, 3.0, 3.0),
            ("y", "lanes", 1.0, 1, 40.0, 36.0, 4.0, 4.0),
            ("y", "hour", 0.0, 1, 20.0, 23.0, 3.0, 3.0),
            ("y", "hour", 1.0, 1, 40.0, 36.0, 4.0, 4.0),
            ("y", "free_speed", 10.0, 2, 30.0, 29.5, 3.5, math.sqrt(12.5)),
        ],
    ),
    "feature_label_profile": (
        "feature IN ('max_vehicles_on_road', 'length')",
        [
            (
                "max_vehicles_on_road",
                1.0,
                4.0,
                3.0,
                math.sqrt(1.5),
                0.5 / math.sqrt(1.5),
            ),
            ("length", 100.0, 100.0, 100.0, 0.0, None),
        ],
    ),
    "free_flow_baseline_metrics": (
        "true",
        [(5, 405.0, math.sqrt(405), 17.0, 1 - 405 / 180)],
    ),
    "join_coverage_report": (
        "link_id <> 2",
        [
            (1, "matched", 2, 0, 2, 2),
            (3, "no_traffic", 0, 0, 0, 0),
            (4, "matched", 1, 0, 1, 1),
            (9, "no_metadata", 1, 1, 0, 0),
        ],
    ),
    "link_delay_curves": (
        "true",
        [(1, 2, 10.0, 10.0, 1.0), (2, 2, None, None, None), (9, 1, None, None, None)],
    ),
    "listed_link_coverage": (
        "true",
        [(1, 2, 2, 2, True), (3, 1, 0, 0, True), (9, 1, 1, 0, False)],
    ),
    "neighbourhood_traffic_by_level": (
        "link_id < 4",
        [
            (1, 0, *[0] * 10),
            (1, 100, *[0] * 10),
            (2, 0, *[0] * 5, 1, *[0] * 4),
            (2, 100, *[0] * 5, 1, *[0] * 4),
        ],
    ),
    "network_congestion_by_hour": (
        "true",
        [(0, 4, 2, 0.4, 120 / 3600, 12.0, 3.0), (1, 1, 1, 0.1, 5 / 3600, 72.0, 0.5)],
    ),
    "prune_redundant_features": (
        "feature LIKE 'm%_on_road' OR feature IN ('length', 'lanes', 'L1_MinLength_OutLinks')",
        [
            ("min_vehicles_on_road", "kept", None, None),
            ("max_vehicles_on_road", "redundant", "min_vehicles_on_road", 1.0),
            ("mean_vehicles_on_road", "redundant", "min_vehicles_on_road", 1.0),
            ("length", "constant", None, None),
            ("lanes", "kept", None, None),
            ("L1_MinLength_OutLinks", "redundant", "lanes", -1.0),
        ],
    ),
    "spread_slowdown_to_unobserved_links": (
        "true",
        [(0, 1, 0, 3.0), (0, 2, 0, 3.0), (0, 3, 1, 3.0), (1, 4, 0, 0.5)],
    ),
    "traffic_lead_correlation": (
        "traffic_column = 'vehicles_on_road' AND lead_windows < 3",
        [
            ("vehicles_on_road", 0, 4, 0.5 / math.sqrt(1.5)),
            ("vehicles_on_road", 1, 2, -1.0),
            ("vehicles_on_road", 2, 0, None),
        ],
    ),
    "training_rows_with_nulls": ("true", [(4, 3600, 1, "vehicles_on_road")]),
    "travel_time_lookup_table": (
        "hour = 0",
        [
            (1, 0, 2, 30.0, "observed"),
            (2, 0, 2, 30.0, "observed"),
            (3, 0, 0, None, "unknown"),
            (4, 0, 0, 10.0, "free_flow"),
        ],
    ),
    "travel_time_reliability": (
        "link_id IN (1, 9)",
        [(1, 2, 30.0, 30.0, 39.0, 1.3), (9, 1, 7.0, 7.0, 7.0, 1.0)],
    ),
    "trip_time_estimates": (
        "true",
        [("a", 0.0, 2, 1, 20.0, 25.0), ("a", 3600.0, 1, 0, None, None)]
        + [("b", 90.0, 2, 1, 40.0, 25.0)],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    common_values = (100, 10, 600, "AVG", 5)
    typed_rows = [
        (1, 0, *common_values, 20),
        (1, 0, *common_values, 30),
        (2, 1, *common_values, 9),
    ]
    raw_rows = [
        (" 1", "0.9", *common_values, 50),
        (1, "0.0 - 30.0", *common_values, 1),
        (3, 7, *common_values, "1.2E2"),
    ]
    column_names = "link hour length freespeed capacity stat volume traveltime".split()
    column_types = "bigint int double double double string double double".split()
    prediction_rows = [
        (*row, datetime(2020, 1, 1, 0, minute, tzinfo=UTC))
        for *row, minute in PREDICTIONS
    ]
    tables = {
        "traversals": building.traversals(spark, TRAVERSALS, levels=5),
        "link_metadata": building.metadata(spark, LINKS, levels=5),
        "link_nodes": building.link_nodes(
            spark, {1: (1, 2), 2: (2, 3), 3: (3, 4), 4: (7, 8)}
        ),
        "link_list": create_local_dataframe(
            spark, zip(["1", " +1\r", "3", "9", "# 4"]), "line string"
        ),
        "hourly_typed": create_local_dataframe(
            spark, typed_rows, ", ".join(map(" ".join, zip(column_names, column_types)))
        ),
        "hourly_raw": create_local_dataframe(
            spark,
            (map(str, row) for row in raw_rows),
            ", ".join(f"{name} string" for name in column_names),
        ),
        "past_predictions": create_local_dataframe(
            spark, prediction_rows, schemas.prediction_log_schema().toDDL()
        ),
    }
    path = tmp_path_factory.mktemp("worked")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    predicate, expected_rows = EXPECTED[name]
    assert_same_rows(
        all_queries()[name](spark, folder).filter(predicate), expected_rows
    )


@pytest.mark.parametrize(
    ("name", "report", "first_row"),
    [
        ("prediction_errors", "preview", (1, 20.0, 10.0, 10.0, 50.0)),
        ("assemble_feature_vectors", "row_counts", (5, 4, 1)),
        ("build_training_table", "row_count", (5,)),
        ("prune_redundant_features", "kept_features", ("min_vehicles_on_road",)),
    ],
)
def test_reports_are_written_regardless_of_log_level(
    spark, folder, tmp_path, name, report, first_row
):
    all_queries()[name](spark, folder, reports=str(tmp_path))
    (report_path,) = tmp_path.glob(f"*/reports/{report}")
    assert spark.read.parquet(str(report_path)).first() == first_row
