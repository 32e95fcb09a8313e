"""Queries that replay recorded data into live tables in batches and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from linktime.queries import sql
from linktime.queries.models import train_and_save_morning_model
from linktime.queries.traffic import VEHICLE_TRIPS_SQL
from linktime.schemas import traversal_schema
from linktime.sources.scratch import new_folder
from linktime.sources.tables import DataFolder
from linktime.streaming.ingest import TraversalIngest
from linktime.streaming.links import LiveLinkState
from linktime.streaming.predictions import LatestPredictions, LiveModelError
from linktime.streaming.replay import replay_as_unordered_batches, replay_as_stream
from linktime.streaming.trips import LiveTrips
from linktime.streaming.windows import (
    LiveCongestionAlerts,
    LiveWindowScores,
    LiveWindowStats,
)


def merge_late_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches with late-arriving traversals into the stored window statistics."""
    table = LiveWindowStats(spark, new_folder(spark, "live-window-stats"))
    return replay_as_unordered_batches(
        table, DataFolder(spark, data_dir).path("traversals")
    )


MERGE_LATE_TRAVERSALS_SQL = f"SELECT * EXCLUDE (window_end) FROM {sql.window_stats()}"


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all traversals and return the stored window statistics."""
    table = LiveWindowStats(spark, new_folder(spark, "live-window-stats"))
    return replay_as_stream(table, DataFolder(spark, data_dir).path("traversals"))


STREAM_WINDOW_STATS_SQL = MERGE_LATE_TRAVERSALS_SQL


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the prediction log in batches, keeping the latest row per model, link and window."""
    table = LatestPredictions(spark, new_folder(spark, "latest-predictions"))
    return replay_as_unordered_batches(
        table, DataFolder(spark, data_dir).path("past_predictions")
    )


UPSERT_LATEST_PREDICTIONS_SQL = """
    SELECT model_name, link_id, window_start, travel_time, Predictedtravel_time, scored_at
    FROM past_predictions QUALIFY row_number() OVER (
        PARTITION BY model_name, link_id, window_start
        ORDER BY scored_at DESC, Predictedtravel_time DESC NULLS LAST, travel_time DESC NULLS LAST
    ) = 1
"""


def stream_ingest_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the traversal stream and count received and stored rows per link and status."""
    table = TraversalIngest(spark, new_folder(spark, "ingest"))
    return replay_as_stream(table, DataFolder(spark, data_dir).path("traversals"))


STREAM_INGEST_TRAVERSALS_SQL = f"""
    SELECT link_id,
           CASE WHEN {" OR ".join(f"{name} IS NULL" for name in traversal_schema().names)}
                THEN 'has_null'
                WHEN NOT (isfinite(travel_time) AND isfinite(enter_time) AND isfinite(leave_time))
                  OR travel_time < 0 THEN 'bad_time'
                WHEN abs(travel_time - (leave_time - enter_time)) > 0.001 THEN 'time_mismatch'
                ELSE 'ok' END AS status,
           sum(copies)::BIGINT AS received_count, count(*) AS stored_count
    FROM (SELECT *, count(*) AS copies FROM traversals GROUP BY ALL) GROUP BY 1, 2
"""


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all traversals and return each link's congested five-minute sliding windows."""
    data = DataFolder(spark, data_dir)
    table = LiveCongestionAlerts(spark, new_folder(spark, "alerts"), data.link_metadata)
    return replay_as_stream(table, data.path("traversals"))


STREAM_CONGESTION_ALERTS_SQL = f"""
    SELECT * FROM (
        SELECT link_id, window_start, count(*) AS traversal_count, avg(travel_time) AS travel_time,
               free_flow_time
        FROM (
            SELECT *, {sql.window_start()} - unnest([0, 100, 200]) AS window_start FROM {sql.FINITE_TRAVERSALS}
        ) JOIN {sql.FREE_FLOW} USING (link_id) GROUP BY ALL
    ) WHERE travel_time >= 2 * free_flow_time
"""


def stream_latest_link_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all traversals and return the latest traversal for each link."""
    table = LiveLinkState(spark, new_folder(spark, "link-state"))
    return replay_as_stream(table, DataFolder(spark, data_dir).path("traversals"))


STREAM_LATEST_LINK_STATE_SQL = f"""
    SELECT link_id, count(*) OVER (PARTITION BY link_id) AS traversal_count,
           leave_time, travel_time, vehicles_on_road
    FROM {sql.FINITE_TRAVERSALS} QUALIFY row_number() OVER (
        PARTITION BY link_id
        ORDER BY leave_time DESC, travel_time DESC, vehicles_on_road DESC NULLS LAST
    ) = 1
"""


def stream_vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all traversals and return complete trips with their origin and destination."""
    table = LiveTrips(spark, new_folder(spark, "trips"))
    return replay_as_stream(table, DataFolder(spark, data_dir).path("traversals"))


STREAM_VEHICLE_TRIPS_SQL = VEHICLE_TRIPS_SQL


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all predictions and return error metrics per model and ten-minute scoring window."""
    table = LiveModelError(spark, new_folder(spark, "model-error"))
    return replay_as_stream(table, DataFolder(spark, data_dir).path("past_predictions"))


STREAM_MODEL_ERROR_SQL = """
    SELECT model_name, floor(epoch_us(scored_at) / 6e8)::BIGINT * 600 AS period_start,
           count(*) AS row_count, count(miss) AS usable_count,
           avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
    FROM (
        SELECT *, CASE WHEN isfinite(travel_time) AND isfinite(Predictedtravel_time)
                       THEN travel_time - Predictedtravel_time END AS miss
        FROM past_predictions
    ) GROUP BY 1, 2
"""


def stream_score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all traversals and score each window with a saved model trained on morning data."""
    data = DataFolder(spark, data_dir)
    output_dir = new_folder(spark, "live-scores")
    table = LiveWindowScores(
        spark, output_dir, train_and_save_morning_model(data), data.link_metadata
    )
    return replay_as_stream(table, data.path("traversals"))
