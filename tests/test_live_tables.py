"""Test late data, duplicates, failures and restarts. ``test_queries_match_sql`` covers final results."""

import math
from datetime import UTC, datetime
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException
from linktime.operators.windows import window_feature_stats
from linktime.schemas import prediction_log_schema
from linktime.sources import files
from linktime.sources.tables import create_local_dataframe
from linktime.sources.versioned import Delivery
from linktime.streaming.ingest import TraversalIngest
from linktime.streaming.links import LiveLinkState
from linktime.streaming.predictions import LatestPredictions, LiveModelError
from linktime.streaming.replay import replay_as_stream
from linktime.streaming.trips import LiveTrips
from linktime.streaming.windows import LiveCongestionAlerts, LiveWindowStats
from tests import building
from tests.building import make_crossing
from tests.comparing import assert_same_rows, get_physical_plan, shuffled_columns


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that appends a source file and runs the stream on a new table instance.

    With ``fail_after``, the first attempt fails right after committing to the named stored table.
    """
    create_json = files.create_json

    def process_batch(
        table_factory, rows, fail_after=None, build_df=building.traversals
    ):
        def create_json_then_fail(session, path, content):
            create_json(session, path, content)
            if f"/{fail_after}/commits/" in path:
                raise OSError("the machine is lost")

        def run_stream():
            table = table_factory(spark, tmp_path / "table")
            table.follow(tmp_path / "source").awaitTermination()
            return table

        batch_df = build_df(spark, rows).coalesce(1)
        batch_df.write.mode("append").parquet(str(tmp_path / "source"))
        if fail_after:
            monkeypatch.setattr(files, "create_json", create_json_then_fail)
            with pytest.raises(StreamingQueryException, match="the machine is lost"):
                run_stream()
            monkeypatch.undo()
        return run_stream()

    return process_batch


def test_window_stats_count_late_rows_exactly_once_after_restart(feed):
    def make_table(spark, path):
        return LiveWindowStats(spark, path, levels=0)

    feed(make_table, [make_crossing(1, 0, 10), make_crossing(1, 90_000, 90_020)])
    stats_df = feed(
        make_table,
        [make_crossing(1, 20, 50, vehicles_on_road=3)],
        fail_after="summaries",
    ).read()
    assert_same_rows(
        stats_df,
        [(1, 0, 2, 20.0, 1.0, 3.0, 2.0, 2.0, 4.0), (1, 90_000, 1, 20.0, *[1.0] * 5)],
    )


def test_reapplying_batch_is_idempotent(spark, tmp_path):
    traversals_df = building.traversals(spark, [make_crossing(1, 0, 10)])
    for batch_name in ("monday", "tuesday", "monday"):
        LiveWindowStats(spark, tmp_path, levels=0).apply(
            traversals_df, Delivery(batch_name)
        )
    assert (
        LiveWindowStats(spark, tmp_path, levels=0).read().first().traversal_count == 2
    )


def shuffled_statistics(stats_df):
    """Return the statistic type of each column run in the plan's only shuffle, skipping key and row count."""
    (columns,) = shuffled_columns(get_physical_plan(stats_df))
    return [stat for stat, _ in groupby(name.partition("_")[0] for name in columns[3:])]


def test_stored_summaries_group_shuffle_columns_by_statistic(spark, tmp_path):
    table = LiveWindowStats(spark, tmp_path, levels=1)
    table.apply(
        building.traversals(spark, [make_crossing(1, 0, 10)], levels=1),
        Delivery("monday"),
    )
    assert shuffled_statistics(table.read()) == ["count", "sum", "min", "max"]


EDGE_CASE_BATCHES = [
    [
        make_crossing(1, 0, 10, vehicles_on_road=None),
        make_crossing(2, 0, 10, vehicles_on_road=None),
    ],
    [],
    [
        *[make_crossing(1, 0, 40, vehicles_on_road=3)] * 2,
        make_crossing(3, 0, 10),
        make_crossing(None, 0, 10),
    ],
    [
        make_crossing(3, 0, 10, vehicles_on_road=math.nan, travel_time=None),
        make_crossing(None, 0, 30),
        *({"leave_time": time} for time in (None, math.nan, math.inf)),
    ],
]
EDGE_CASE_BATCH_STATS = [
    (1, 0, 3, 30.0, 3.0, 3.0, 3.0, 3.0, 6.0),
    (2, 0, 1, 10.0, *[None] * 5),
    (3, 0, 2, 10.0, 1.0, *[math.nan] * 4),
    (None, 0, 2, 20.0, 1.0, 1.0, 1.0, 1.0, 2.0),
]


def test_aggregates_nulls_duplicates_and_empty_batches(spark, tmp_path):
    table = LiveWindowStats(spark, tmp_path, levels=0)
    assert table.read().collect() == []
    for batch_number, rows in enumerate(EDGE_CASE_BATCHES):
        table.apply(building.traversals(spark, rows), Delivery("feed", batch_number))
    assert_same_rows(table.read(), EDGE_CASE_BATCH_STATS)


def test_resumed_stream_aggregates_edge_cases_and_groups_shuffle_columns_by_statistic(
    feed,
):
    def make_table(spark, path):
        return LiveWindowStats(spark, path, levels=0)

    for rows in EDGE_CASE_BATCHES:
        stats_df = feed(make_table, rows).read()
    assert shuffled_statistics(stats_df) == ["count", "sum", "min", "max"]
    assert_same_rows(stats_df, EDGE_CASE_BATCH_STATS)


def test_late_row_is_counted_without_overwriting_newer_state(feed):
    feed(LiveLinkState, [make_crossing(1, 500, 520)])
    state_df = feed(
        LiveLinkState,
        [make_crossing(1, 0, 10), make_crossing(2, 0, 5)],
        fail_after="links",
    ).read()
    assert_same_rows(state_df, [(1, 2, 520.0, 20.0, 1.0), (2, 1, 5.0, 5.0, 1.0)])


def prediction_log(spark, rows):
    """Build a prediction log from (link ID, prediction, scoring minute) tuples. The label is always 10."""
    log_rows = [
        (link_id, 0, "m", 10.0, prediction, datetime.fromtimestamp(60 * minute, UTC))
        for link_id, prediction, minute in rows
    ]
    return create_local_dataframe(spark, log_rows, prediction_log_schema().toDDL())


def test_upsert_keeps_latest_predictions_after_restart(feed):
    feed(LatestPredictions, [(1, 11.0, 5), (2, 12.0, 5)], build_df=prediction_log)
    updates = [(1, 13.0, 4), (2, 14.0, 6), (3, 15.0, 0)]
    latest_df = feed(LatestPredictions, updates, "latest", prediction_log).read()
    assert_same_rows(
        latest_df["link_id", "Predictedtravel_time"], [(1, 11.0), (2, 14.0), (3, 15.0)]
    )


def test_model_errors_count_late_rows_exactly_once_after_restart(feed):
    feed(LiveModelError, [(1, 11.0, 0), (1, 15.0, 900)], build_df=prediction_log)
    feed(LiveModelError, [(2, 3.0, 9)], "errors", prediction_log)
    errors_df = feed(LiveModelError, [(3, None, 1)], build_df=prediction_log).read()
    assert_same_rows(
        errors_df, [("m", 0, 3, 2, 4.0, 5.0), ("m", 54_000, 1, 1, 5.0, 5.0)]
    )


@pytest.mark.parametrize(
    "name", ["window-stats", "alerts", "trips", "link-state", "ingest"]
)
def test_late_row_does_not_rewrite_entire_partition(spark, feed, tmp_path, name):
    def make_table(spark, path):
        metadata_df = building.metadata(spark, dict.fromkeys(range(200), {}))
        return {
            "window-stats": lambda: LiveWindowStats(spark, path, levels=0),
            "alerts": lambda: LiveCongestionAlerts(spark, path, metadata_df),
            "trips": lambda: LiveTrips(spark, path),
            "link-state": lambda: LiveLinkState(spark, path),
            "ingest": lambda: TraversalIngest(spark, path, levels=0),
        }[name]()

    feed(
        make_table,
        [make_crossing(link_id, 0, 50, f"v{link_id}") for link_id in range(200)],
    )
    feed(make_table, [make_crossing(7, 50, 90, "v7")])
    written_files = [
        str(part_file)
        for part_file in tmp_path.glob("table/*/data/0000000002-*/*/part-*")
    ]
    assert 0 < spark.read.parquet(*written_files).count() < 10


def test_later_rows_retract_alert(feed):
    def make_table(spark, path):
        return LiveCongestionAlerts(spark, path, building.metadata(spark, {1: {}}))

    initial_alerts_df = feed(make_table, [make_crossing(1, 0, 25)]).read()
    assert_same_rows(initial_alerts_df.select("window_start"), [(-200,), (-100,), (0,)])
    remaining_alerts_df = feed(
        make_table, [make_crossing(1, 100, 110)], fail_after="totals"
    ).read()
    assert_same_rows(remaining_alerts_df, [(1, -200, 1, 25.0, 10.0)])


def test_late_traversal_merges_trips_and_duplicates_are_ignored(feed):
    endpoint_rows = [make_crossing(1, 3000, 3300), make_crossing(3, 3900, 7300)]
    assert feed(LiveTrips, endpoint_rows).read().count() == 2
    merged_df = feed(
        LiveTrips, [make_crossing(2, 3550, 3650), endpoint_rows[0]], fail_after="trips"
    ).read()
    assert_same_rows(merged_df, [("v", 3000.0, 7300.0, 3, 1, 3)])
    assert_same_rows(feed(LiveTrips, endpoint_rows).read(), merged_df)


def test_ingest_deduplicates_and_quarantines_invalid_rows(spark, feed):
    def make_table(spark, path):
        return TraversalIngest(spark, path, levels=0)

    valid_row = make_crossing(1, 0, 10, "v")
    other_valid_row = make_crossing(1, 0, 10, "V")
    invalid_rows = [
        valid_row | {"leave_time": None},
        valid_row | {"leave_time": math.nan},
        valid_row | {"travel_time": 10.002},
    ]
    feed(make_table, [valid_row, valid_row, *invalid_rows])
    ingest = feed(
        make_table, [valid_row, other_valid_row, *invalid_rows], fail_after="accepted"
    )
    assert_same_rows(
        ingest.read(),
        [
            (1, "ok", 4, 2),
            (1, "has_null", 2, 1),
            (1, "bad_time", 2, 1),
            (1, "time_mismatch", 2, 1),
        ],
    )
    assert_same_rows(
        ingest.accepted(), building.traversals(spark, [valid_row, other_valid_row])
    )
    assert_same_rows(
        ingest.quarantined().drop("status"), building.traversals(spark, invalid_rows)
    )


@pytest.mark.parametrize(("size", "batches"), [(0, 1), (7, 3)])
def test_replay_splits_single_file_into_micro_batches(spark, tmp_path, size, batches):
    traversals_df = building.traversals(spark, [make_crossing(1, 0, 10)] * size)
    traversals_df.coalesce(1).write.parquet(str(tmp_path / "recorded"))
    table = LiveWindowStats(spark, tmp_path / "table", levels=0)
    stats_df = replay_as_stream(table, tmp_path / "recorded")
    assert sum(row.traversal_count for row in stats_df.collect()) == size
    assert (
        len(files.child_names(spark, tmp_path / "table/checkpoint/commits")) == batches
    )
