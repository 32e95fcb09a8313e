import math
from statistics import correlation

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linktime.operators import congestion, profiling, skew, trips
from linktime.settings import MAX_BROADCAST_BYTES, MIN_SPLIT_ROWS
from tests import building
from tests.building import make_crossing
from tests.comparing import assert_same_rows, get_physical_plan, shuffled_columns


def test_empty_or_uncongested_window_ends_congestion_episode(spark):
    timings = [(50, 20), (150, 30), (150, 50), (250, 19), (350, 20), (550, 90)]
    rows = [
        make_crossing(1, leave_time - travel_time, leave_time)
        for leave_time, travel_time in timings
    ]
    episodes_df = congestion.congestion_episodes(
        building.traversals(spark, rows), building.metadata(spark, {1: {}})
    )
    assert_same_rows(
        episodes_df,
        [(1, 0, 200, 3, 40.0), (1, 300, 400, 1, 20.0), (1, 500, 600, 1, 90.0)],
    )


def test_occupancy_carries_across_hours_and_counts_exits_before_entries(spark):
    rows = [
        make_crossing(1, 0, 9000, "parked"),
        *[make_crossing(1, 4000, 4010, "a")] * 2,
        make_crossing(1, 4010, 4020, "b", vehicles_on_road=7),
        make_crossing(1, 8000, 8001, None),
    ]
    peaks_df = congestion.link_peak_occupancy(building.traversals(spark, rows))
    assert_same_rows(peaks_df, [(1, 4, 2, 4000.0, 7.0)])


def test_turn_requires_consecutive_traversals_without_time_gap(spark):
    rows = [
        *[make_crossing(1, 0, 2000, "slow"), make_crossing(2, 2000, 2010, "slow")],
        *[
            make_crossing(1, 0, 10, "quick"),
            make_crossing(3, 10, 20, "quick"),
            make_crossing(4, 21, 30, "quick"),
        ],
        *[
            make_crossing(1, 0, 900, "two"),
            make_crossing(9, 400, 410, "two"),
            make_crossing(2, 900, 910, "two"),
        ],
    ]
    turns_df = trips.turn_travel_times(building.traversals(spark, rows))
    assert_same_rows(turns_df, [(1, 2, 1, 2000.0, 0.5), (1, 3, 1, 10.0, 0.5)])


def test_trip_ends_only_when_gap_since_max_leave_time_exceeds_threshold(spark):
    intervals = [(0, 1000), (10, 20), (1300, 1310), (1610.25, 1620)]
    rows = [
        make_crossing(link_id, *interval)
        for link_id, interval in enumerate(intervals, 1)
    ]
    assert_same_rows(
        trips.vehicle_trips(building.traversals(spark, rows)),
        [("v", 0.0, 1310.0, 3, 1, 3), ("v", 1610.25, 1620.0, 1, 4, 4)],
    )


class TestLeadCorrelation:
    @pytest.fixture
    def correlate(self, spark):
        """Correlate (link ID, leave time, vehicle count, travel time) rows at leads of up to two windows."""

        def compute_correlations(rows, metadata_df):
            columns = ("link_id", "leave_time", "vehicles_on_road", "travel_time")
            rows = building.traversals(
                spark, [dict(zip(columns, row, strict=True)) for row in rows]
            )
            correlations_df = profiling.traffic_lead_correlation(
                rows, metadata_df, levels=0, max_lead=2
            )
            return correlations_df.drop("traffic_column")

        return compute_correlations

    def test_pairs_are_aggregated_before_shuffle(self, spark, correlate, written_plans):
        correlations_df = correlate(
            [(1, 0, 1, 10), (1, 100, 2, 20)], building.metadata(spark, {1: {}})
        )
        plans = "\n".join([*written_plans, get_physical_plan(correlations_df)])
        assert "SortMergeJoin" not in plans
        assert not any("slowdown" in columns for columns in shuffled_columns(plans))

    def test_lead_is_measured_in_windows_not_rows(self, spark, correlate):
        rows = [
            (1, 0, 1, 10),
            (1, 200, 5, 40),
            (1, 300, None, 20),
            (1, 400, 2, 30),
            (2, 100, 3, 5),
        ]
        assert_same_rows(
            correlate(rows, building.metadata(spark, {1: {}, 2: {"length": 10.0}})),
            [
                (0, 4, correlation([1, 5, 2, 3], [1, 4, 3, 5])),
                (1, 1, None),
                (2, 2, -1.0),
            ],
        )

    def test_edge_cases_produce_no_spurious_pairs(self, spark, correlate):
        extreme_rows = [
            (1, -1e300, 1, 10),
            (1, 1e300, 2, 20),
            (1, 1e300, 2, 20),
            (1, 1e300, math.nan, 20),
        ]
        invalid_rows = [
            (None, 0, 1, 10),
            (1, None, 1, 10),
            (1, 0, 1, math.inf),
            (2, 0, 1, 10),
        ]
        metadata_df = building.metadata(
            spark, {1: {}, 2: {"free_speed": 0.0}, None: {}}
        )
        assert_same_rows(
            correlate(extreme_rows + invalid_rows, metadata_df),
            [(0, 2, 1.0), (1, 0, None), (2, 0, None)],
        )
        assert_same_rows(
            correlate([], metadata_df), [(lead, 0, None) for lead in range(3)]
        )

    def test_duplicate_metadata_key_fans_out_both_sides_of_pair(self, spark, correlate):
        duplicate_link_df = building.metadata(spark, {1: {"length": 50.0}})
        metadata_df = building.metadata(spark, {1: {}}).union(duplicate_link_df)
        assert_same_rows(
            correlate([(1, 0, 1, 10), (1, 100, 2, 30)], metadata_df),
            [
                (0, 8, correlation([1, 1, 2, 2], [1, 2, 3, 6])),
                (1, 4, None),
                (2, 0, None),
            ],
        )


class TestBusyKeys:
    @pytest.fixture
    def rows(self, spark, configure):
        configure({MIN_SPLIT_ROWS.key: 100})
        return spark.range(3000).selectExpr("if(id % 3 = 0, 0, id % 100) AS key", "id")

    def test_only_skewed_keys_are_split(self, rows):
        skewed_keys = skew.find_skewed_keys(rows, ["key"])
        assert_same_rows(
            rows.filter(skewed_keys.match).select("key").distinct(), [(0,)]
        )
        assert skewed_keys.tasks_needed > 2
        assert not skew.find_skewed_keys(rows, ["id"])

    def test_running_totals_match_plain_window_function(self, rows):
        skewed_keys = skew.find_skewed_keys(rows, ["key"])
        key_window = Window.partitionBy("key")
        assert_same_rows(
            skew.with_running_total(rows, ["key"], ["id"], col("id"), skewed_keys),
            rows.select(
                "*",
                F.sum("id").over(key_window.orderBy("id")),
                F.sum("id").over(key_window),
            ),
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
    def test_skew_join_with_large_dimension_matches_plain_join(
        self, spark, configure, rows, how
    ):
        configure({MAX_BROADCAST_BYTES.key: 0})
        dimension_df = spark.range(50).selectExpr("int(id) AS key", "-id AS value")
        joined_df = skew.skew_join(rows, dimension_df, ["key"], how)
        assert "SortMergeJoin" in get_physical_plan(
            joined_df
        ) and "BroadcastHashJoin" in get_physical_plan(joined_df)
        assert_same_rows(joined_df, rows.join(dimension_df, "key", how))
