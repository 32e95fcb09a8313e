"""Traffic analytics queries: congestion, reliability, turns and trips."""

from pyspark.sql import DataFrame, SparkSession

from linktime.columns import traffic_columns
from linktime.operators import congestion, distributions, profiling, trips
from linktime.plans import publishing
from linktime.queries import sql
from linktime.sources.scratch import new_folder
from linktime.sources.tables import DataFolder


def free_flow_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the free-flow baseline (length / free speed) against mean window travel times."""
    data = DataFolder(spark, data_dir)
    return congestion.free_flow_baseline_metrics(data.traversals, data.link_metadata)


FREE_FLOW_BASELINE_METRICS_SQL = f"""
    SELECT {sql.metrics("label", "free_flow_time")}
    FROM (
        SELECT link_id, avg(travel_time) AS label FROM {sql.FINITE_TRAVERSALS}
        GROUP BY link_id, {sql.window_start()}
    ) JOIN {sql.FREE_FLOW} USING (link_id)
"""


def travel_time_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a lookup table of travel times by link and hour for route planners."""
    data = DataFolder(spark, data_dir)
    output_dir = new_folder(spark, "published")
    return publishing.publish_lookup_table(
        data.traversals, data.link_metadata, output_dir
    )


TRAVEL_TIME_LOOKUP_TABLE_SQL = f"""
    SELECT link_id, hour::INT AS hour, coalesce(n, 0) AS traversal_count,
           coalesce(observed, free_flow_time) AS travel_time,
           CASE WHEN n > 0 THEN 'observed' WHEN free_flow_time IS NOT NULL THEN 'free_flow'
                ELSE 'unknown' END AS basis
    FROM (SELECT link_id, unnest(range(30)) AS hour FROM link_metadata)
    LEFT JOIN {sql.FREE_FLOW} USING (link_id)
    LEFT JOIN (
        SELECT link_id, floor(leave_time / 3600) AS hour,
               count(*) AS n, avg(travel_time) AS observed
        FROM {sql.FINITE_TRAVERSALS} WHERE travel_time > 0 GROUP BY 1, 2
    ) USING (link_id, hour)
"""


def network_congestion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network-wide traffic volume and congestion metrics by hour."""
    data = DataFolder(spark, data_dir)
    return congestion.network_congestion_by_hour(data.traversals, data.link_metadata)


NETWORK_CONGESTION_BY_HOUR_SQL = f"""
    SELECT floor(leave_time / 3600)::BIGINT AS hour, count(*) AS traversal_count,
           count(DISTINCT link_id) AS link_count, sum(length) / 1000 AS vehicle_km,
           sum(travel_time) / 3600 AS vehicle_hours, vehicle_km / vehicle_hours AS speed_kmh,
           sum(travel_time) / sum(free_flow_time) AS slowdown
    FROM {sql.FINITE_TRAVERSALS} JOIN {sql.FREE_FLOW} USING (link_id) WHERE travel_time > 0 GROUP BY 1
"""


def bottleneck_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 links by total delay."""
    data = DataFolder(spark, data_dir)
    return congestion.bottleneck_links(data.traversals, data.link_metadata)


BOTTLENECK_LINKS_SQL = f"""
    SELECT link_id, row_number() OVER (ORDER BY total_delay DESC, link_id)::INT AS position,
           traversal_count, total_delay, L1_flow_capacity_out_in_ratio
    FROM (
        SELECT link_id, count(*) AS traversal_count,
               sum(greatest(travel_time - free_flow_time, 0)) AS total_delay
        FROM traversals JOIN {sql.FREE_FLOW} USING (link_id)
        WHERE isfinite(travel_time) GROUP BY link_id
    ) JOIN {sql.FILLED_METADATA} USING (link_id)
    WHERE total_delay > 0 QUALIFY position <= 100
"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each link's consecutive congested windows into episodes."""
    data = DataFolder(spark, data_dir)
    return congestion.congestion_episodes(data.traversals, data.link_metadata)


CONGESTION_EPISODES_SQL = f"""
    WITH congested AS (
        SELECT link_id, {sql.window_start()} AS start, count(*) AS n, avg(travel_time) AS mean_time
        FROM {sql.FINITE_TRAVERSALS} JOIN {sql.FREE_FLOW} USING (link_id)
        GROUP BY 1, 2 HAVING mean_time >= 2 * any_value(free_flow_time)
    ), flagged AS (
        SELECT *, start - 100 IS DISTINCT FROM lag(start) OVER by_time AS begins FROM congested
        WINDOW by_time AS (PARTITION BY link_id ORDER BY start)
    )
    SELECT link_id, episode_start, max(start) + 100 AS episode_end,
           sum(n)::BIGINT AS traversal_count, max(mean_time) AS peak_travel_time
    FROM (
        SELECT *, max(start) FILTER (begins) OVER (PARTITION BY link_id ORDER BY start)
            AS episode_start
        FROM flagged
    ) GROUP BY 1, 2
"""


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 95th-percentile travel time per link."""
    return distributions.travel_time_reliability(DataFolder(spark, data_dir).traversals)


TRAVEL_TIME_RELIABILITY_SQL = """
    SELECT link_id, count(*) AS traversal_count, avg(travel_time) AS mean_time,
           quantile_cont(travel_time, 0.5) AS p50, quantile_cont(travel_time, 0.95) AS p95,
           p95 / p50 AS planning_ratio
    FROM traversals WHERE isfinite(travel_time) AND travel_time > 0 GROUP BY link_id
"""


def approx_travel_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail travel times per link, per hour and overall."""
    return distributions.approx_travel_time_quantiles(
        DataFolder(spark, data_dir).traversals
    )


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct vehicle counts per link, per hour and overall."""
    return distributions.approx_distinct_vehicles(
        DataFolder(spark, data_dir).traversals
    )


def link_delay_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each link's delay in seconds per additional vehicle using linear regression."""
    return congestion.link_delay_curves(DataFolder(spark, data_dir).traversals)


LINK_DELAY_CURVES_SQL = f"""
    SELECT link_id, count(*) AS traversal_count,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
           pow({sql.correlation("x", "y")}, 2) AS r2
    FROM (SELECT link_id, vehicles_on_road AS x, travel_time AS y FROM traversals)
    WHERE isfinite(x) AND isfinite(y) GROUP BY link_id
"""


def traffic_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each traffic column with link slowdown at a range of lead times."""
    data = DataFolder(spark, data_dir)
    return profiling.traffic_lead_correlation(data.traversals, data.link_metadata)


TRAFFIC_LEAD_CORRELATION_SQL = f"""
    WITH used AS (
        SELECT *, floor(leave_time / 100) AS w FROM {sql.FINITE_TRAVERSALS} JOIN {sql.FREE_FLOW} USING (link_id)
    ), traffic AS (
        SELECT link_id, w, traffic_column, avg(value) AS x
        FROM used UNPIVOT (value FOR traffic_column IN ({", ".join(traffic_columns())}))
        WHERE isfinite(value) GROUP BY ALL
    ), outcomes AS (
        SELECT link_id, w, avg(travel_time) / any_value(free_flow_time) AS y FROM used GROUP BY 1, 2
    ), pairs AS (
        SELECT traffic_column, outcomes.w - traffic.w AS lead_windows, x, y
        FROM traffic JOIN outcomes USING (link_id) WHERE lead_windows BETWEEN 0 AND 6
    )
    SELECT traffic_column, lead_windows::INT AS lead_windows, count(x) AS pair_count,
           {sql.correlation("x", "y")} AS correlation
    FROM (
        SELECT *, unnest(range(7)) AS lead_windows
        FROM (SELECT unnest({traffic_columns()}) AS traffic_column)
    ) LEFT JOIN pairs USING (traffic_column, lead_windows)
    GROUP BY 1, 2
"""


def link_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each link's peak concurrent vehicle count from traversals with its reported peak."""
    return congestion.link_peak_occupancy(DataFolder(spark, data_dir).traversals)


LINK_PEAK_OCCUPANCY_SQL = """
    WITH crossings AS (
        SELECT link_id, vehicle_id, enter_time, leave_time,
               max(vehicles_on_road) FILTER (isfinite(vehicles_on_road)) AS reported
        FROM traversals
        WHERE isfinite(enter_time) AND isfinite(leave_time) AND enter_time < leave_time GROUP BY ALL
    ), peaks AS (
        SELECT link_id, instant AS peak_time, count(*) AS peak_vehicles
        FROM (SELECT DISTINCT link_id, enter_time AS instant FROM crossings)
        JOIN crossings USING (link_id) WHERE enter_time <= instant AND instant < leave_time
        GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY peak_vehicles DESC, instant) = 1
    )
    SELECT link_id, count(*) AS crossing_count, peak_vehicles, peak_time,
           max(reported) AS reported_peak
    FROM crossings JOIN peaks USING (link_id) GROUP BY ALL
"""


def turn_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean travel time and turn share for each link, grouped by next link."""
    return trips.turn_travel_times(DataFolder(spark, data_dir).traversals)


TURN_TRAVEL_TIMES_SQL = f"""
    SELECT link_id AS from_link, to_link, count(*) AS turn_count,
           avg(leave_time - enter_time) AS mean_time,
           turn_count / sum(turn_count) OVER (PARTITION BY link_id) AS turn_share
    FROM (
        SELECT *, lead(link_id) OVER in_order AS to_link,
               lead(enter_time) OVER in_order AS next_entry
        FROM {sql.CROSSINGS}
        WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY enter_time, leave_time, link_id)
    ) WHERE next_entry = leave_time GROUP BY 1, 2
"""


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize traversals into trips with an origin, destination, start time and end time."""
    return trips.vehicle_trips(DataFolder(spark, data_dir).traversals)


VEHICLE_TRIPS_SQL = f"""
    SELECT vehicle_id, min(enter_time) AS trip_start, max(leave_time) AS trip_end,
           count(*) AS crossing_count,
           first(link_id ORDER BY enter_time, leave_time, link_id) AS origin_link,
           last(link_id ORDER BY enter_time, leave_time, link_id) AS destination_link
    FROM {sql.CROSSINGS_BY_TRIP} GROUP BY vehicle_id, trip
"""


def trip_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual trip times with estimates summed from a previous run's hourly link times."""
    data = DataFolder(spark, data_dir)
    return trips.trip_time_estimates(data.traversals, data.hourly_typed)


TRIP_TIME_ESTIMATES_SQL = f"""
    SELECT vehicle_id, min(enter_time) AS trip_start, count(*) AS crossing_count,
           count(estimate) AS estimated_count,
           sum(leave_time - enter_time) FILTER (estimate IS NOT NULL) AS actual_time,
           sum(estimate) AS estimated_time
    FROM {sql.CROSSINGS_BY_TRIP} LEFT JOIN (
        SELECT link, hour, avg(traveltime) AS estimate FROM hourly_typed
        WHERE isfinite(traveltime) GROUP BY ALL
    ) ON link = link_id AND hour = floor(leave_time / 3600)
    GROUP BY vehicle_id, trip
"""
