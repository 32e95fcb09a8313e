"""Network congestion analysis: cluster congested links and impute slowdown for unobserved links.

Links are neighbours when they share a node. Both jobs join through nodes instead of enumerating
link pairs, whose number grows quadratically with the degree of a junction.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from linktime.network.contraction import connected_components
from linktime.operators.congestion import (
    CONGESTION_FACTOR,
    hourly_travel_time,
    is_congested,
    slowdown,
)
from linktime.operators.metadata import free_flow_times
from linktime.operators.skew import skew_join
from linktime.operators.traversals import (
    filter_positive_travel_times,
    filter_finite_times,
)
from linktime.sources.scratch import materialize

MAX_SPREAD_HOPS = 5


def congestion_clusters(
    traversals: DataFrame,
    link_nodes: DataFrame,
    metadata: DataFrame,
    factor: float = CONGESTION_FACTOR,
) -> DataFrame:
    """Group each hour's congested links into connected components, keyed by minimum link ID."""
    congested = materialize(
        hourly_travel_time(filter_finite_times(traversals))
        .join(free_flow_times(metadata), "link_id")
        .filter(is_congested(factor))
        .join(link_nodes, "link_id")
        .select("hour", "link_id", "from_node", "to_node"),
        "congested-links",
    )
    labels = connected_components(congested, scope=["hour"]).withColumnRenamed(
        "node", "from_node"
    )
    members = congested.join(labels, ["hour", "from_node"])
    clusters = members.groupBy("hour", "label").agg(
        F.min("link_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return skew_join(
        members, materialize(clusters, "clusters"), ["hour", "label"]
    ).select("hour", "link_id", "cluster_id", "cluster_size")


def spread_slowdown(
    traversals: DataFrame,
    link_nodes: DataFrame,
    metadata: DataFrame,
    max_hops: int = MAX_SPREAD_HOPS,
) -> DataFrame:
    """Return hourly ``slowdown`` for observed links and links within ``max_hops`` of them.

    Values propagate breadth-first: an unobserved link gets the unweighted mean of its neighbours
    in the previous frontier.
    """
    observed = (
        hourly_travel_time(filter_positive_travel_times(traversals))
        .join(free_flow_times(metadata), "link_id")
        .join(link_nodes, "link_id", "left_semi")
        .select("hour", "link_id", lit(0).alias("hops"), slowdown())
    )
    adjacency_keys = _link_adjacency_keys(link_nodes)
    frontiers = [materialize(observed, "slowdowns")]
    for hops in range(1, max_hops + 1):
        # Any visited neighbour of the current frontier must be in one of the last two frontiers.
        visited = reduce(DataFrame.union, frontiers[-2:])
        next_frontier = (
            _neighbour_means(frontiers[-1], adjacency_keys)
            .join(visited, ["hour", "link_id"], "left_anti")
            .select("hour", "link_id", lit(hops).alias("hops"), "slowdown")
        )
        frontiers.append(materialize(next_frontier, "slowdowns"))
    return reduce(DataFrame.union, frontiers)


def _link_adjacency_keys(link_nodes: DataFrame) -> DataFrame:
    """Return each link's (``low``, ``high``) node join keys with an inclusion-exclusion ``sign``.

    Each endpoint has sign +1 and the endpoint pair has sign -1. A parallel link matches all three
    keys, so it counts once like any other neighbour. A self-loop has a single key.
    """
    return (
        link_nodes.selectExpr(
            "link_id",
            "least(from_node, to_node) AS a",
            "greatest(from_node, to_node) AS b",
            "int(from_node <> to_node) AS apart",
        )
        .selectExpr(
            "link_id",
            "stack(3, a, a, 1, b, b, apart, a, b, -apart) AS (low, high, sign)",
        )
        .filter("sign <> 0")
    )


def _neighbour_means(frontier: DataFrame, adjacency_keys: DataFrame) -> DataFrame:
    totals_by_key = (
        frontier.join(adjacency_keys, "link_id")
        .groupBy("hour", "low", "high")
        .agg(F.sum("slowdown").alias("total"), count("*").alias("links"))
    )
    sign = col("sign")
    return (
        totals_by_key.join(adjacency_keys, ["low", "high"])
        .groupBy("hour", "link_id")
        .agg(
            (F.sum(sign * col("total")) / F.sum(sign * col("links"))).alias("slowdown")
        )
    )
