"""Single-source shortest paths with travel times that may vary by hour.

Edges are *connections* from ``from_node`` to ``to_node``. Each can be entered during the half-open
interval [``opens``, ``closes``) and takes ``cost`` seconds. Vehicles may wait at nodes.

A route across a large network has thousands of links, too many to run one Spark job per hop. The
graph is instead partitioned into compact regions of bounded size. In each iteration, every region
with an improved entry time is fully searched in its own task and propagates its exit times to its
neighbours. The iteration count is therefore roughly the number of regions on a route.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lead, least, lit, when

from linktime.columns import LABEL
from linktime.functions.clock import HOUR
from linktime.functions.numbers import is_finite, is_positive
from linktime.network.contraction import compact_regions
from linktime.operators.congestion import hourly_travel_time
from linktime.operators.metadata import free_flow_times
from linktime.operators.traversals import busiest_link, filter_link
from linktime.settings import MAX_REGION_ROWS
from linktime.sources.scratch import WorkFolder, materialize

# 07:55, in seconds since midnight.
MORNING_PEAK = 28_500.0

CONNECTION_COLUMNS = ("from_node", "to_node", "opens", "closes", "cost")


def hub_node(traversals: DataFrame, link_nodes: DataFrame) -> DataFrame:
    """Return the end node of the network's busiest link as ``node_id``."""
    busiest = filter_link(link_nodes, busiest_link(traversals, among=link_nodes))
    return busiest.select(col("to_node").alias("node_id"))


def all_day_costs(
    traversals: DataFrame, link_nodes: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return each link's mean travel time as its cost, falling back to its free-flow time.

    Links with neither are dropped.
    """
    means = (
        traversals.filter(is_positive(LABEL))
        .groupBy("link_id")
        .agg(avg(LABEL).alias(LABEL))
    )
    return (
        link_nodes.join(means, "link_id", "left")
        .join(free_flow_times(metadata), "link_id", "left")
        .withColumn("cost", coalesce(LABEL, "free_flow_time"))
        .filter(col("cost").isNotNull())
        .select("link_id", "from_node", "to_node", "cost")
    )


def all_day_connections(
    traversals: DataFrame, link_nodes: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Build connections with unbounded entry intervals from ``all_day_costs``."""
    return (
        all_day_costs(traversals, link_nodes, metadata)
        .withColumns({"opens": lit(-math.inf), "closes": lit(math.inf)})
        .select(*CONNECTION_COLUMNS)
    )


def hourly_connections(
    traversals: DataFrame, link_nodes: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Build connections from mean travel time by entry hour, filling gaps with free-flow time."""
    valid_traversals = traversals.filter(is_finite("enter_time") & is_positive(LABEL))
    opens = col("hour").cast("double") * HOUR
    observed = hourly_travel_time(valid_traversals, clock="enter_time").select(
        "link_id", opens.alias("opens"), (opens + HOUR).alias("closes"), LABEL
    )
    # Each interval also emits the gap after it. An empty sentinel interval emits the leading gap.
    sentinels = link_nodes.select("link_id", lit(-math.inf), lit(-math.inf), lit(None))
    link_window = Window.partitionBy("link_id").orderBy("opens")
    intervals_expr = (
        f"stack(2, opens, closes, {LABEL}, closes, next_opens, free_flow_time)"
    )
    return (
        observed.union(sentinels)
        .withColumn("next_opens", lead("opens", default=math.inf).over(link_window))
        .join(link_nodes, "link_id")
        .join(free_flow_times(metadata), "link_id", "left")
        .selectExpr(
            "from_node", "to_node", f"{intervals_expr} AS (opens, closes, cost)"
        )
        .filter(col("cost").isNotNull() & (col("opens") < col("closes")))
    )


def earliest_arrivals(
    connections: DataFrame, origins: DataFrame, departure: float
) -> DataFrame:
    """Return the earliest ``arrival_time`` for each ``node_id`` reachable from ``origins``."""
    spark = connections.sparkSession
    sources = origins.select(
        col("node_id").cast("bigint").alias("node"), lit(float(departure)).alias("time")
    ).distinct()
    with WorkFolder(spark, "routing") as work:
        still_open = connections.select(*CONNECTION_COLUMNS).filter(
            col("closes") > departure
        )
        edges = work.save(
            compact_regions(still_open.distinct(), MAX_REGION_ROWS.of(spark), work)
        )
        entry_nodes = work.save(_region_entry_nodes(edges, sources))
        entry_times, pending_count = work.save_and_count(
            entry_nodes.join(sources, "node").select(
                "region", "node", "time", lit(True).alias("news")
            )
        )
        while pending_count:
            reached = _search_regions(edges, entry_times.filter("news"))
            entry_times, pending_count = work.save_and_measure(
                _relax_entry_times(entry_times, reached, entry_nodes), count_if("news")
            )
        reached = (
            _search_regions(edges, entry_times).select("node", "time").union(sources)
        )
        arrivals = reached.groupBy(col("node").alias("node_id"))
        return materialize(
            arrivals.agg(F.min("time").alias("arrival_time")), "arrivals"
        )


def _region_entry_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the (``region``, ``node``) pairs where routes start or enter from another region."""
    inbound_regions = edges.groupBy(col("to_node").alias("node")).agg(
        F.min("region").alias("least"), F.max("region").alias("greatest")
    )
    region = col("region")
    has_cross_region_edge = (col("least") != region) | (col("greatest") != region)
    return (
        edges.select("region", col("from_node").alias("node"))
        .distinct()
        .join(inbound_regions, "node", "left")
        .join(sources, "node", "left")
        .filter(col("time").isNotNull() | has_cross_region_edge)
        .select("region", "node")
    )


def _relax_entry_times(
    entry_times: DataFrame, reached: DataFrame, entry_nodes: DataFrame
) -> DataFrame:
    """Update entry times with earlier arrivals and set ``news`` where another search is needed.

    Times a region finds for its own entry nodes are not flagged: it has already expanded them.
    """
    is_same_region = col("source") == col("region")
    candidates = (
        reached.withColumnRenamed("region", "source")
        .join(entry_nodes, "node")
        .withColumns({"offer": col("time"), "time": when(is_same_region, col("time"))})
    )
    known_time = F.min("time")
    candidate_time = F.min("offer")
    return (
        entry_times.unionByName(candidates, allowMissingColumns=True)
        .groupBy("region", "node")
        .agg(
            least(known_time, candidate_time).alias("time"),
            (
                known_time.isNull() | coalesce(candidate_time < known_time, lit(False))
            ).alias("news"),
        )
    )


def _search_regions(edges: DataFrame, entry_times: DataFrame) -> DataFrame:
    """Compute earliest arrival times within each region present in ``entry_times``."""
    entry_times = entry_times.select("region", "node", "time")
    return (
        edges.join(entry_times, "region", "left_semi")
        .groupBy("region")
        .cogroup(entry_times.groupBy("region"))
        .applyInArrow(_make_region_search(), "region bigint, node bigint, time double")
    )


def _make_region_search() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-region Dijkstra search as a closure so it is serialized with its tasks."""

    def search(edges: pa.Table, entry_times: pa.Table) -> pa.Table:
        from_nodes, *edge_columns = (
            edges[name].to_numpy().tolist() for name in CONNECTION_COLUMNS
        )
        adjacency = defaultdict(list)
        for from_node, edge in zip(
            from_nodes, zip(*edge_columns, strict=True), strict=True
        ):
            adjacency[from_node].append(edge)

        best_times = dict(
            zip(
                entry_times["node"].to_pylist(),
                entry_times["time"].to_pylist(),
                strict=True,
            )
        )
        queue = sorted((time, node) for node, time in best_times.items())
        while queue:
            time, node = heapq.heappop(queue)
            if time > best_times[node]:
                continue
            for to_node, opens, closes, cost in adjacency[node]:
                arrival = max(time, opens) + cost
                if time < closes and arrival < best_times.get(to_node, math.inf):
                    best_times[to_node] = arrival
                    heapq.heappush(queue, (arrival, to_node))

        region = pa.repeat(entry_times["region"][0], len(best_times))
        return pa.table(
            {
                "region": region,
                "node": list(best_times),
                "time": list(best_times.values()),
            }
        )

    return search
