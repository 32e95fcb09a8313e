"""Check road network jobs that cannot be expressed in SQL against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pyarrow.parquet as pq
import pytest

from linktime.network import contraction, routing
from linktime.queries import network
from linktime.schemas import metadata_schema
from linktime.settings import MAX_REGION_ROWS
from linktime.sources.scratch import WorkFolder
from linktime.sources.tables import create_local_dataframe
from tests import building
from tests.building import make_crossing
from tests.comparing import assert_same_rows


def is_positive(value):
    return value is not None and 0 < value < math.inf


def relax_until_stable(links, origin, departure_time, arrival_fn):
    arrivals, changed = {origin: departure_time}, True
    while changed:
        changed = False
        for link_id, (src, dst) in links.items():
            if src in arrivals and arrival_fn(link_id, arrivals[src]) < arrivals.get(
                dst, math.inf
            ):
                arrivals[dst], changed = arrival_fn(link_id, arrivals[src]), True
    return arrivals.items()


class ReferenceNetwork:
    """Road network tables loaded from a data directory into plain Python collections."""

    def __init__(self, data_dir):
        self.traversals, nodes, metadata = (
            pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            for name in ("traversals", "link_nodes", "link_metadata")
        )
        self.links = {
            row["link_id"]: (row["from_node"], row["to_node"]) for row in nodes
        }
        traversal_counts = Counter(row["link_id"] for row in self.traversals)
        _, self.hub = self.links[
            min(self.links, key=lambda link_id: (-traversal_counts[link_id], link_id))
        ]
        self.free_flow = {
            row["link_id"]: row["length"] / row["free_speed"]
            for row in metadata
            if is_positive(row["length"]) and is_positive(row["free_speed"])
        }

    def cost(self, link_id, travel_times):
        travel_times = [time for time in travel_times if is_positive(time)]
        return (
            mean(travel_times)
            if travel_times
            else self.free_flow.get(link_id, math.inf)
        )


def test_fastest_times_match_reference_on_edge_cases(spark, odd_dir):
    reference = ReferenceNetwork(odd_dir)

    def compute_arrival(link_id, now):
        travel_times = [
            row["travel_time"]
            for row in reference.traversals
            if row["link_id"] == link_id
        ]
        return now + reference.cost(link_id, travel_times)

    expected = relax_until_stable(reference.links, reference.hub, 0.0, compute_arrival)
    assert len(expected) > 5
    assert_same_rows(network.fastest_times_from_hub(spark, odd_dir), expected)


def test_earliest_arrivals_match_reference_on_edge_cases(spark, odd_dir):
    reference = ReferenceNetwork(odd_dir)
    travel_times = defaultdict(list)
    for row in reference.traversals:
        if row["enter_time"] is not None and math.isfinite(row["enter_time"]):
            travel_times[row["link_id"], row["enter_time"] // 3600].append(
                row["travel_time"]
            )

    def compute_arrival(link_id, now):
        hours = range(int(now // 3600), 40)
        return min(
            max(now, hour * 3600) + reference.cost(link_id, travel_times[link_id, hour])
            for hour in hours
        )

    expected = relax_until_stable(
        reference.links, reference.hub, 28_500.0, compute_arrival
    )
    assert_same_rows(network.earliest_arrival_at_peak(spark, odd_dir), expected)


def test_routing_waits_for_congestion_to_clear_or_link_to_open(spark):
    nodes_df = building.link_nodes(spark, {1: (0, 1), 2: (1, 2), 3: (2, 3)})
    rows = [
        make_crossing(1, 0, 3000),
        make_crossing(2, 7200, 7205),
        make_crossing(3, 0, 5),
    ]
    connections_df = routing.hourly_connections(
        building.traversals(spark, rows), nodes_df, building.metadata(spark, {1: {}})
    )
    arrivals_df = routing.earliest_arrivals(
        connections_df, spark.range(1).toDF("node_id"), 3500
    )
    assert_same_rows(arrivals_df, [(0, 3500.0), (1, 3610.0), (2, 7205.0)])


def test_routes_across_many_regions(spark, configure):
    configure({MAX_REGION_ROWS.key: 150})
    rng, grid_size = random.Random(3), 14
    edges = [(n, n + 1) for n in range(grid_size**2) if (n + 1) % grid_size]
    edges += [(n, n + grid_size) for n in range(grid_size**2 - grid_size)]
    links = dict(enumerate(edges + [edge[::-1] for edge in edges]))
    costs = {link_id: float(rng.randint(1, 30)) for link_id in links}
    connections_df = create_local_dataframe(
        spark,
        [(*links[link_id], -math.inf, math.inf, costs[link_id]) for link_id in links],
        "from_node bigint, to_node bigint, opens double, closes double, cost double",
    )
    assert_same_rows(
        routing.earliest_arrivals(connections_df, spark.range(1).toDF("node_id"), 0),
        relax_until_stable(links, 0, 0.0, lambda link_id, now: now + costs[link_id]),
    )


def test_connected_components_handles_long_chains(spark):
    edges_df = (
        spark.range(3000)
        .where("id <> 999")
        .selectExpr("id AS from_node", "id + 1 AS to_node")
    )
    sizes_df = (
        contraction.connected_components(edges_df)
        .groupBy("label")
        .count()
        .select("count")
    )
    assert_same_rows(sizes_df, [(1000,), (2001,)])


def test_regions_have_bounded_size_and_preserve_locality(spark):
    chain_df = spark.range(2000).selectExpr("id AS from_node", "id + 1 AS to_node")
    star_df = spark.range(1000).selectExpr("-1L AS from_node", "-2 - id AS to_node")
    with WorkFolder(spark, "regions") as work_folder:
        edges_pdf = contraction.compact_regions(
            chain_df.union(star_df), 100, work_folder
        ).toPandas()
    chain_regions = edges_pdf[edges_pdf.from_node >= 0].sort_values("from_node").region
    assert len(edges_pdf) == 3000
    assert edges_pdf.region.value_counts().max() < 150
    assert (chain_regions.diff() != 0).sum() < 500
