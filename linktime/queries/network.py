"""Queries on the road network graph."""

from pyspark.sql import DataFrame, SparkSession

from linktime import columns
from linktime.columns import DIRECTIONS, NODE_DEGREE_COLUMNS, LINK_ATTRIBUTE_COLUMNS
from linktime.functions.numbers import double_array
from linktime.network import detours, jams, routing, traffic
from linktime.plans import publishing
from linktime.queries import sql
from linktime.sources.scratch import new_folder
from linktime.sources.tables import DataFolder

# Defines the ``levels`` CTE: one row per link, direction, level and neighbouring link (``other``).
_WITH_LEVELS = """
    WITH RECURSIVE follows AS (
        SELECT a.link_id AS a, b.link_id AS b FROM link_nodes a
        JOIN link_nodes b ON b.from_node = a.to_node
    ), walks AS (
        SELECT a, b, 1 AS steps FROM follows
        UNION
        SELECT walks.a, follows.b, steps + 1 FROM walks JOIN follows ON follows.a = walks.b
        WHERE steps < 5
    ), shortest AS (
        SELECT a, b, min(steps) AS level FROM walks WHERE a <> b GROUP BY ALL
    ), levels AS (
        SELECT a AS link_id, 'OutLinks' AS direction, level, b AS other FROM shortest
        UNION ALL
        SELECT b, 'InLinks', level, a FROM shortest
    )
"""
_TOUCHES = """(
    SELECT DISTINCT a.link_id AS a, b.link_id AS b
    FROM (SELECT link_id, unnest([from_node, to_node]) AS node FROM link_nodes) a
    JOIN (SELECT link_id, unnest([from_node, to_node]) AS node FROM link_nodes) b USING (node)
)"""


def _mapped_link_hours_sql(where: str) -> str:
    return f"""(
        SELECT floor(leave_time / 3600)::BIGINT AS hour, link_id, free_flow_time,
               avg(travel_time) AS mean_time
        FROM {sql.FINITE_TRAVERSALS} JOIN {sql.FREE_FLOW} USING (link_id) JOIN link_nodes USING (link_id)
        WHERE {where} GROUP BY ALL
    )"""


def rebuild_link_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild node degrees and neighbourhood attributes from the graph and export for training."""
    data = DataFolder(spark, data_dir)
    path = new_folder(spark, "link-metadata")
    rebuilt_df = publishing.export_rebuilt_metadata(
        data.link_nodes, data.link_metadata, path
    )
    downstream_cols, upstream_cols = (
        columns.neighbourhood_columns(direction) for direction in DIRECTIONS
    )
    return rebuilt_df.select(
        "link_id",
        *NODE_DEGREE_COLUMNS,
        double_array(downstream_cols).alias("out_link_stats"),
        double_array(upstream_cols).alias("in_link_stats"),
    )


REBUILD_LINK_METADATA_SQL = f"""
    {_WITH_LEVELS}, measured AS (
        SELECT link_id AS other, unnest(range(5)) AS measure, unnest({sql.doubles(LINK_ATTRIBUTE_COLUMNS)}) AS x
        FROM link_metadata
    ), slots AS (
        SELECT link_id, direction, measure, unnest(range(1, 6)) AS level
        FROM (
            SELECT *, unnest(range(5)) AS measure
            FROM (SELECT link_id, unnest({list(DIRECTIONS)}) AS direction FROM link_nodes)
        )
    ), stats AS (
        SELECT link_id, direction, measure, level,
               [coalesce(sum(x), 0), min(x), max(x), median(x), avg(x),
                CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_samp(x) END] AS six
        FROM slots LEFT JOIN (SELECT * FROM levels JOIN measured USING (other) WHERE isfinite(x))
        USING (link_id, direction, measure, level) GROUP BY 1, 2, 3, 4
    ), lists AS (
        SELECT link_id, direction, flatten(list(six ORDER BY measure, level)) AS stats
        FROM stats GROUP BY ALL
    ), degrees AS (
        SELECT node, count(*) FILTER (ends)::INT AS ins, count(*) FILTER (NOT ends)::INT AS outs
        FROM (
            SELECT unnest([to_node, from_node]) AS node, unnest([true, false]) AS ends
            FROM link_nodes
        ) GROUP BY node
    )
    SELECT link.link_id,
           f.ins AS FromNode_InLinksSize, f.outs AS FromNode_OutLinksSize,
           f.ins + f.outs AS FromNode_TotalLinksSize,
           t.ins AS ToNode_InLinksSize, t.outs AS ToNode_OutLinksSize,
           t.ins + t.outs AS ToNode_TotalLinksSize,
           down.stats AS out_link_stats, up.stats AS in_link_stats
    FROM link_nodes link
    JOIN degrees f ON f.node = from_node JOIN degrees t ON t.node = to_node
    JOIN lists down ON down.link_id = link.link_id AND down.direction = 'OutLinks'
    JOIN lists up ON up.link_id = link.link_id AND up.direction = 'InLinks'
"""


def neighbourhood_traffic_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upstream and downstream vehicles per level from enter/leave times and the graph."""
    data = DataFolder(spark, data_dir)
    return traffic.neighbourhood_traffic_by_level(data.traversals, data.link_nodes)


_LEVEL_TOTALS = ", ".join(
    f"coalesce(sum(n) FILTER (direction = '{direction}' AND level = {level}), 0)::BIGINT"
    f" AS L{level}_TotalVeh_{direction}"
    for direction in DIRECTIONS
    for level in range(1, 6)
)
NEIGHBOURHOOD_TRAFFIC_BY_LEVEL_SQL = f"""
    {_WITH_LEVELS}, crossings AS (
        SELECT DISTINCT link_id, vehicle_id, enter_time, leave_time FROM traversals
        WHERE isfinite(enter_time) AND isfinite(leave_time)
    ), wanted AS (
        SELECT DISTINCT link_id, {sql.window_start()} AS window_start
        FROM crossings SEMI JOIN link_nodes USING (link_id)
    ), under_way AS (
        SELECT link_id AS other, window_start, count(*) AS n
        FROM crossings JOIN (SELECT DISTINCT window_start FROM wanted)
        ON enter_time <= window_start AND window_start < leave_time GROUP BY ALL
    )
    SELECT link_id, window_start, {_LEVEL_TOTALS}
    FROM wanted LEFT JOIN levels USING (link_id) LEFT JOIN under_way USING (other, window_start)
    GROUP BY 1, 2
"""


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest link's end node to all reachable nodes."""
    data = DataFolder(spark, data_dir)
    edges = routing.all_day_connections(
        data.traversals, data.link_nodes, data.link_metadata
    )
    hub = routing.hub_node(data.traversals, data.link_nodes)
    return routing.earliest_arrivals(edges, hub, 0).withColumnRenamed(
        "arrival_time", "seconds"
    )


def earliest_arrival_at_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's earliest arrival, leaving the busiest link's end at the morning peak."""
    data = DataFolder(spark, data_dir)
    edges = routing.hourly_connections(
        data.traversals, data.link_nodes, data.link_metadata
    )
    hub = routing.hub_node(data.traversals, data.link_nodes)
    return routing.earliest_arrivals(edges, hub, routing.MORNING_PEAK)


def reroute_trips_around_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips affected by the scenario's closures, with fastest times before and after."""
    data = DataFolder(spark, data_dir)
    return detours.reroute_trips(
        data.traversals, data.link_nodes, data.link_metadata, data.road_changes
    )


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hour's congested links into connected components."""
    data = DataFolder(spark, data_dir)
    return jams.congestion_clusters(
        data.traversals, data.link_nodes, data.link_metadata
    )


CONGESTION_CLUSTERS_SQL = f"""
    WITH RECURSIVE congested AS (
        SELECT hour, link_id FROM {_mapped_link_hours_sql("true")} WHERE mean_time >= 2 * free_flow_time
    ), joined AS (
        SELECT hour, link_id, link_id AS other FROM congested
        UNION
        SELECT joined.hour, joined.link_id, b
        FROM joined JOIN {_TOUCHES} ON a = other
        JOIN congested ON congested.link_id = b AND congested.hour = joined.hour
    )
    SELECT hour, link_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM joined GROUP BY ALL
"""


def spread_slowdown_to_unobserved_links(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Impute hourly slowdown for unobserved links from the nearest observed links."""
    data = DataFolder(spark, data_dir)
    return jams.spread_slowdown(data.traversals, data.link_nodes, data.link_metadata)


_SPREADING = "".join(f""", within_{hops} AS MATERIALIZED (
        SELECT * FROM within_{hops - 1}
        UNION ALL
        SELECT * FROM (
            SELECT hour, b AS link_id, {hops}, avg(slowdown)
            FROM within_{hops - 1} JOIN {_TOUCHES} ON a = link_id WHERE hops = {hops - 1}
            GROUP BY 1, 2
        ) ANTI JOIN within_{hops - 1} USING (hour, link_id)
    )""" for hops in range(1, 6))
SPREAD_SLOWDOWN_TO_UNOBSERVED_LINKS_SQL = f"""
    WITH within_0 AS MATERIALIZED (
        SELECT hour, link_id, 0 AS hops, mean_time / free_flow_time AS slowdown
        FROM {_mapped_link_hours_sql("travel_time > 0")}
    ){_SPREADING}
    SELECT * FROM within_5
"""
