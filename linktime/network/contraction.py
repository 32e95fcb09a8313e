"""Graph contraction: iteratively merge neighbouring nodes into larger groups.

Implements randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each pass assigns every node to the node with the lowest hash among itself and its
neighbours. The graph shrinks by a steady factor, so the number of passes grows with the logarithm
of its size rather than with its diameter, which is large for road networks.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from linktime.functions.draws import hash_randint
from linktime.sources.scratch import WorkFolder, materialize

# Regions stop growing once the inter-group edge count implies groups of roughly the target size.
_BORDERS_PER_REGION = 16
_MIN_REGIONS = 4


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Assign a component ``label`` to every ``node`` of a ``from_node``, ``to_node`` edge list.

    Edges are treated as undirected. Each value of the ``scope`` columns is a separate graph.
    """
    with WorkFolder(edges.sparkSession, "contraction") as work:
        passes = _contract_graph(edges, scope, work, until_edges=0)
        labelled = [groups.withColumn("label", col("group")) for groups in passes]
        return materialize(_propagate_labels(labelled, scope), "components")


def compact_regions(edges: DataFrame, max_edges: int, work: WorkFolder) -> DataFrame:
    """Add a ``region`` that groups up to about ``max_edges`` edges with nearby start nodes.

    A node's region is its coarsest group within the limit. If a single node exceeds the limit,
    its edges are salted across several regions.
    """
    edges, num_edges = work.save_and_count(edges)
    by_node = edges.groupBy(col("from_node").alias("node"))
    node_sizes = sizes = work.save(by_node.agg(F.count("*").alias("size")))

    max_border_edges = _BORDERS_PER_REGION * max(
        _MIN_REGIONS, math.ceil(num_edges / max_edges)
    )
    labelled = []
    for pass_index, groups in enumerate(
        _contract_graph(edges, (), work, until_edges=max_border_edges)
    ):
        group_sizes = (
            groups.join(sizes, "node").groupBy("group").agg(F.sum("size").alias("size"))
        )
        group_sizes = work.save(group_sizes)
        within_limit = groups.join(
            group_sizes.filter(col("size") <= max_edges), "group", "left_semi"
        )
        labelled.append(
            within_limit.withColumn("label", xxhash64(lit(pass_index), "group"))
        )
        sizes = group_sizes.withColumnRenamed("group", "node")

    nodes = node_sizes.join(_propagate_labels(labelled, ()), "node", "left")
    salt = hash_randint(ceil(col("size") / max_edges), 0, *edges.columns)
    region = coalesce("label", xxhash64("node", salt)).alias("region")
    return edges.join(nodes, col("from_node") == col("node")).select(
        region, *edges.columns
    )


def _contract_graph(
    edges: DataFrame, scope: Sequence[str], work: WorkFolder, until_edges: int
) -> Iterator[DataFrame]:
    """Yield each pass's ``node`` to ``group`` mapping. Its groups become the next pass's nodes."""
    for pass_index in count():
        groups = work.save(_group_by_min_neighbour(edges, scope, pass_index))
        yield groups
        edges, num_edges = work.save_and_count(_inter_group_edges(groups, edges, scope))
        if num_edges <= until_edges:
            return


def _propagate_labels(passes: Sequence[DataFrame], scope: Sequence[str]) -> DataFrame:
    """Propagate each group's ``label`` back through the passes to its original nodes."""

    def inherit_labels(parents: DataFrame, children: DataFrame) -> DataFrame:
        parent_labels = parents.select(
            *scope, col("node").alias("group"), col("label").alias("wider")
        )
        joined = children.join(parent_labels, [*scope, "group"], "left")
        return joined.withColumn("label", coalesce("wider", "label"))

    return reduce(inherit_labels, reversed(passes)).select(*scope, "node", "label")


def _group_by_min_neighbour(
    edges: DataFrame, scope: Sequence[str], seed: int
) -> DataFrame:
    src, dst = col("from_node"), col("to_node")
    min_hash_node = when(xxhash64(lit(seed), src) < xxhash64(lit(seed), dst), src)
    return (
        edges.withColumn("choice", min_hash_node.otherwise(dst))
        .select(*scope, explode(array(src, dst)).alias("node"), "choice")
        .groupBy(*scope, "node")
        .agg(min_by("choice", xxhash64(lit(seed), "choice")).alias("group"))
    )


def _inter_group_edges(
    groups: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    for side in ("from", "to"):
        side_groups = groups.withColumnsRenamed(
            {"node": f"{side}_node", "group": f"{side}_group"}
        )
        edges = edges.join(side_groups, [*scope, f"{side}_node"])
    return (
        edges.filter(col("from_group") != col("to_group"))
        .select(
            *scope,
            least("from_group", "to_group").alias("from_node"),
            greatest("from_group", "to_group").alias("to_node"),
        )
        .distinct()
    )
