"""Tests for rerouting around closures, using hand-computed results and all-pairs shortest paths."""

import math
import random
from itertools import product

import pytest

from linktime.network import detours
from linktime.settings import MAX_REGION_ROWS
from linktime.sources.tables import create_local_dataframe
from tests import building
from tests.building import make_crossing
from tests.comparing import assert_same_rows


def all_pairs_shortest_times(nodes, edges):
    dist = {
        (src, dst): 0.0 if src == dst else math.inf
        for src, dst in product(nodes, nodes)
    }
    for src, dst, cost, _ in edges:
        dist[src, dst] = min(dist[src, dst], cost)
    for via, src, dst in product(nodes, repeat=3):
        dist[src, dst] = min(dist[src, dst], dist[src, via] + dist[via, dst])
    return {pair: time for pair, time in dist.items() if time < math.inf}


def test_reroute_handles_detoured_unreachable_and_unmapped_trips(spark):
    endpoints = {
        1: (1, 2),
        2: (2, 3),
        3: (2, 4),
        4: (4, 3),
        5: (3, 5),
        6: (3, 1),
        7: (1, 3),
    }
    closures = [(2, True), (2, False), (2, True), (5, True), (3, None), (4, False)]
    rows = [
        *(
            make_crossing(1, 0.0, 10.0, "detour"),
            make_crossing(2, 310.0, 320.0, "detour"),
        ),
        make_crossing(1, 621.0, 631.0, "detour"),
        *[make_crossing(5, 0.0, 4.0, "cut off")] * 2,
        make_crossing(5, 0.0, 10.0, ""),
        *(
            make_crossing(link, 10.0 * n, 10.0 * n + 10, "loop")
            for n, link in enumerate((1, 2, 6))
        ),
        *(
            make_crossing(2, 0.0, 10.0, "off the map"),
            make_crossing(99, 10.0, 20.0, "off the map"),
        ),
    ]
    rerouted_df = detours.reroute_trips(
        building.traversals(spark, rows),
        building.link_nodes(spark, endpoints),
        building.metadata(spark, {3: {}, 4: {"length": 250.0}, 7: {"free_speed": 0.0}}),
        create_local_dataframe(spark, closures, "link_id bigint, closed boolean"),
    )
    expected = [("detour", 0.0, 20.0, 45.0), ("cut off", 0.0, 6.0, None)]
    expected += [("loop", 0.0, 0.0, 0.0), ("off the map", 0.0, None, None)]
    assert_same_rows(rerouted_df, expected)


def test_fastest_times_match_floyd_warshall_across_regions_and_batches(
    spark, configure
):
    configure({MAX_REGION_ROWS.key: "40"})
    rng, nodes = random.Random(1), range(24)
    edges = [
        (*rng.choices(nodes, k=2), float(rng.randint(5, 9)), rng.random() < 0.2)
        for _ in range(90)
    ]
    edges.append((0, 24, 1.0, True))
    before = all_pairs_shortest_times(range(25), edges)
    after = all_pairs_shortest_times(
        range(25), [edge for edge in edges if not edge[-1]]
    )

    times_df = detours.fastest_times(
        create_local_dataframe(
            spark,
            edges,
            "from_node bigint, to_node bigint, cost double, closed boolean",
        ),
        create_local_dataframe(
            spark, product(range(25), repeat=2), "origin bigint, destination bigint"
        ),
    )
    assert_same_rows(
        times_df, [(*pair, time, after.get(pair)) for pair, time in before.items()]
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the frontier nodes of each search pass over the regions."""
    frontiers = []
    original_search = detours._search_regions

    def spy_search_regions(edges_df, frontier_df, *args):
        frontiers.append({row.node for row in frontier_df.collect()})
        return original_search(edges_df, frontier_df, *args)

    monkeypatch.setattr(detours, "_search_regions", spy_search_regions)
    return frontiers


def make_chain_network(spark, *extra_edges):
    edges = [
        (*endpoints, 1.0, False)
        for n in range(300)
        for endpoints in ((n, n + 1), (n + 1, n))
    ]
    schema = "from_node bigint, to_node bigint, cost double, closed boolean"
    return create_local_dataframe(spark, [*edges, *extra_edges], schema)


def test_single_region_network_takes_one_pass(spark, passes):
    pairs_df = create_local_dataframe(
        spark, [(0, 60)], "origin bigint, destination bigint"
    )
    assert_same_rows(
        detours.fastest_times(make_chain_network(spark), pairs_df),
        [(0, 60, 60.0, 60.0)],
    )
    assert passes == [{0}]


def test_unreachable_destinations_do_not_trigger_full_network_search(
    spark, configure, passes
):
    configure({MAX_REGION_ROWS.key: "400"})
    dead_end_edges = [(0, 400, 1.0, True), (400, 400, 1.0, False), (0, 500, 1.0, True)]
    pairs = [(0, 400), (0, 500), (0, 600), (100, 125)]
    times_df = detours.fastest_times(
        make_chain_network(spark, *dead_end_edges),
        create_local_dataframe(spark, pairs, "origin bigint, destination bigint"),
    )
    assert_same_rows(
        times_df, [(0, 400, 1.0, None), (0, 500, 1.0, None), (100, 125, 25.0, 25.0)]
    )
    assert max(map(max, passes)) < 200


def test_empty_pairs_return_no_rows(spark):
    schema = "from_node bigint, to_node bigint, cost double, closed boolean"
    edges_df = create_local_dataframe(spark, [(1, 2, 1.0, None)], schema)
    pairs_df = create_local_dataframe(spark, [], "origin bigint, destination bigint")
    assert detours.fastest_times(edges_df, pairs_df).collect() == []
