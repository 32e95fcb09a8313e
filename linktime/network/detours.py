"""Compute the travel time impact of road closures on affected trips.

All trips are routed together, over the same size-bounded regions that ``routing`` uses. Trips with
the same origin and destination share a *search*. Between passes, a search keeps only its times at
region borders, and once it reaches its destination it prunes slower paths. Searches in a heavily
loaded region are split into batches, and the region's roads are replicated for each batch.

Two optimizations keep short trips cheap regardless of network size. A search that may have to leave
its region is limited to a travel time *horizon*, which grows with each pass. A search also ends
early if its destination is reachable only from a small set of nodes that excludes its origin.
Neither affects the resulting times.
"""

import heapq
import math
from collections import defaultdict, deque
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linktime.functions.draws import hash_randint
from linktime.network.contraction import compact_regions
from linktime.network.routing import all_day_costs
from linktime.operators.skew import skew_join
from linktime.operators.trips import trips_over_links
from linktime.settings import MAX_REGION_ROWS, get_parallelism
from linktime.sources.scratch import WorkFolder, materialize

_ENDS = ["origin", "destination"]
_SEARCH = [*_ENDS, "avoids_closed"]
_REACHED = (
    "origin bigint, destination bigint, avoids_closed boolean, node bigint, offer double, "
    "unfinished boolean"
)

# Each batch replicates its region, so within these limits use only enough to saturate the cluster.
_MIN_BATCH_ENTRIES = 100
_MAX_BATCH_ENTRIES = 50_000
_BATCHES_PER_CORE = 2

# Initial horizon as a multiple of the average road cost, and its growth factor per pass.
_FIRST_HORIZON = 8
_HORIZON_GROWTH = 1.5

# Node limit for the reverse reachability check. Beyond it, fall back to the forward search.
_ENCLAVE_NODES = 100

# Sentinel time for an unreachable destination. As an upper bound, it terminates the search.
_CUT_OFF = -1.0


def reroute_trips(
    traversals: DataFrame,
    link_nodes: DataFrame,
    metadata: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Return ``fastest_times`` for each affected trip, keyed by ``vehicle_id`` and ``trip_start``.

    A trip is affected if it traverses a link marked ``closed`` in any row of ``changes``. It is
    routed from the start of its first link to the end of its last, and its times are null if
    either is missing from the network.
    """
    closed_links = changes.where("closed").select("link_id", "closed").distinct()
    trips = materialize(trips_over_links(traversals, closed_links), "hit-trips")
    for endpoint, node_col in zip(_ENDS, ("from_node", "to_node"), strict=True):
        nodes = link_nodes.select("link_id", col(node_col).cast("bigint")).toDF(
            f"{endpoint}_link", endpoint
        )
        trips = skew_join(trips, nodes, [f"{endpoint}_link"], "left")

    roads = all_day_costs(traversals, link_nodes, metadata).join(
        closed_links, "link_id", "left"
    )
    times = fastest_times(roads, trips)
    return skew_join(trips, times, _ENDS, "left").select(
        "vehicle_id", "trip_start", "time_before", "time_after"
    )


def fastest_times(roads: DataFrame, od_pairs: DataFrame) -> DataFrame:
    """Compute ``time_before`` and ``time_after`` closures for each ``origin`` and ``destination``.

    ``roads`` needs ``from_node``, ``to_node``, a positive ``cost`` and a nullable ``closed`` flag.
    The time from a node to itself is 0. Pairs disconnected by the closures get a null
    ``time_after``, and pairs that never had a route are omitted.
    """
    searches = (
        od_pairs.select(*(col(endpoint).cast("bigint") for endpoint in _ENDS))
        .dropna()
        .distinct()
        .withColumn("avoids_closed", explode(lit([False, True])))
    )
    with WorkFolder(roads.sparkSession, "detours") as work:
        roads, node_regions = _partition_by_region(roads, work)
        horizon = _FIRST_HORIZON * (roads.agg(avg("cost")).first()[0] or math.inf)
        candidates = _filter_feasible_searches(searches, roads).selectExpr(
            *_SEARCH,
            "origin AS node",
            "0D AS offer",
            "double(NULL) AS time",
            "false AS unfinished",
        )
        state, pending = work.save_and_measure(
            _relax_times(candidates), count_if("news")
        )
        while pending:
            entries = state.where("news").join(node_regions, "node")
            reached = _search_regions(roads, entries, pending, horizon, work)
            candidates = state.unionByName(reached, allowMissingColumns=True)
            state, pending = work.save_and_measure(
                _relax_times(candidates), count_if("news")
            )
            horizon *= _HORIZON_GROWTH

        time = col("time")
        avoids_closed = col("avoids_closed")
        arrivals = state.where((col("node") == col("destination")) & (time != _CUT_OFF))
        times = arrivals.groupBy(_ENDS).agg(
            F.min(when(~avoids_closed, time)).alias("time_before"),
            F.min(when(avoids_closed, time)).alias("time_after"),
        )
        return materialize(times, "route-times")


def _partition_by_region(
    roads: DataFrame, work: WorkFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the roads with a ``region`` assigned, and the mapping from nodes to regions.

    ``is_exit`` flags roads that lead into another region. Each road also carries the in-degree of
    both its nodes in the full network.
    """
    max_region_rows = MAX_REGION_ROWS.of(roads.sparkSession)
    roads, num_roads = work.save_and_count(
        roads.select("from_node", "to_node", "cost", "closed")
    )
    in_degrees = roads.groupBy("to_node").count()
    if num_roads > max_region_rows:
        roads = work.save(compact_regions(roads, max_region_rows, work))
    else:
        roads = roads.withColumn("region", lit(0).cast("bigint"))
    node_regions = work.save(
        roads.select("region", col("from_node").alias("node")).distinct()
    )
    next_regions = node_regions.groupBy(col("node").alias("to_node")).agg(
        F.min("region").alias("least"), F.max("region").alias("greatest")
    )
    is_exit = (col("least") != col("region")) | (col("greatest") != col("region"))
    annotated = roads.join(next_regions, "to_node", "left").select(
        *roads.columns, is_exit.alias("is_exit")
    )
    for node_col in ("from_node", "to_node"):
        annotated = annotated.join(
            in_degrees.toDF(node_col, f"into_{node_col}"), node_col, "left"
        )
    return work.save(annotated), node_regions


def _filter_feasible_searches(searches: DataFrame, roads: DataFrame) -> DataFrame:
    """Keep searches whose destination equals the origin or has a usable incoming road."""
    by_destination = roads.groupBy(col("to_node").alias("destination"))
    closure_flags = by_destination.agg(
        bool_and(col("closed").eqNullSafe(True)).alias("shut")
    )
    has_usable_road = col("shut").isNotNull() & ~(col("shut") & col("avoids_closed"))
    joined = skew_join(searches, closure_flags, ["destination"], "left")
    return joined.where(has_usable_road | (col("origin") == col("destination")))


def _relax_times(candidates: DataFrame) -> DataFrame:
    """Relax each node's ``time`` to its best candidate ``offer`` and flag the frontier in ``news``.

    ``bound`` is the best time at the destination so far. A search with an empty frontier keeps
    only its destination row.
    """
    current_time = F.min("time")
    candidate_time = F.min("offer")
    search_window = Window.partitionBy(_SEARCH)
    is_improved = coalesce(candidate_time < current_time, current_time.isNull())
    is_destination = col("node") == col("destination")
    bound = F.min(when(is_destination, col("time")).otherwise(math.inf)).over(
        search_window
    )
    return (
        candidates.groupBy(*_SEARCH, "node")
        .agg(
            least(current_time, candidate_time).alias("time"),
            (is_improved | (count_if("unfinished") > 0)).alias("news"),
        )
        .withColumn("bound", bound)
        .withColumn("news", col("news") & (col("time") < col("bound")))
        .withColumn("goes_on", bool_or("news").over(search_window))
        .where(is_destination | col("goes_on"))
        .drop("goes_on")
    )


def _search_regions(
    roads: DataFrame, entries: DataFrame, pending: int, horizon: float, work: WorkFolder
) -> DataFrame:
    """Return each search's candidate time (``offer``) at its destination and at region exits.

    If a search hits the horizon, its entries are returned flagged as ``unfinished``.
    """
    target_size = pending // (_BATCHES_PER_CORE * get_parallelism(roads.sparkSession))
    batch_size = min(max(target_size, _MIN_BATCH_ENTRIES), _MAX_BATCH_ENTRIES)
    num_batches = ceil(count("*") / batch_size).alias("batches")
    batch_counts, num_tasks = work.save_and_measure(
        entries.groupBy("region").agg(num_batches), F.sum("batches")
    )
    batch_id = hash_randint(col("batches"), 0, *_SEARCH).cast("bigint")
    batched_entries = work.save(
        skew_join(entries, batch_counts, ["region"]).withColumn("batch", batch_id)
    )
    all_batch_ids = explode(sequence(lit(0), col("batches") - 1))
    replicated_roads = roads.join(batch_counts, "region").withColumn(
        "batch", all_batch_ids
    )

    # Searches cost far more than their data size suggests, so AQE must not coalesce the partitions.
    def group_by_batch(df: DataFrame) -> GroupedData:
        return df.repartition(2 * (num_tasks or 1), "region", "batch").groupBy(
            "region", "batch"
        )

    return (
        group_by_batch(replicated_roads)
        .cogroup(group_by_batch(batched_entries))
        .applyInArrow(_make_batch_search(horizon), _REACHED)
    )


def _make_batch_search(horizon: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-region Dijkstra search as a closure, so it is serialized with its tasks."""
    schema = to_arrow_schema(StructType.fromDDL(_REACHED))
    fields = (
        "from_node",
        "to_node",
        "cost",
        "closed",
        "into_from_node",
        "into_to_node",
    )

    def search_batch(roads: pa.Table, entries: pa.Table) -> pa.Table:
        out_edges = defaultdict(list)
        open_out_edges = defaultdict(list)
        in_edges = defaultdict(list)
        in_degrees = {}
        entries_by_search = defaultdict(dict)
        results = []
        exits = set(roads["to_node"].filter(roads["is_exit"]).to_pylist())
        effective_horizon = horizon if exits else math.inf
        road_columns = (roads[name].to_pylist() for name in fields)
        for src, dst, cost, closed, src_in_degree, dst_in_degree in zip(
            *road_columns, strict=True
        ):
            in_degrees[src], in_degrees[dst] = src_in_degree or 0, dst_in_degree
            in_edges[dst].append((src, closed))
            out_edges[src].append((dst, cost))
            if not closed:
                open_out_edges[src].append(out_edges[src][-1])
        for row in entries.to_pylist():
            entries_by_search[tuple(row[name] for name in (*_SEARCH, "bound"))][
                row["node"]
            ] = row["time"]

        def is_unreachable(origin: int, destination: int, avoids_closed: bool) -> bool:
            """Return whether a bounded reverse BFS proves the origin cannot reach the destination."""
            visited = {destination}
            frontier = deque([destination])
            while frontier and origin not in visited and len(visited) <= _ENCLAVE_NODES:
                node = frontier.popleft()
                if len(in_edges[node]) != in_degrees.get(node):
                    return False
                for src, closed in in_edges[node]:
                    if src not in visited and not (closed and avoids_closed):
                        visited.add(src)
                        frontier.append(src)
            return not frontier

        for (*key, bound), entry_times in entries_by_search.items():
            _, destination, avoids_closed = key
            if is_unreachable(*key):
                results.append((*key, destination, _CUT_OFF, False))
                continue
            adjacency, best_times = (
                open_out_edges if avoids_closed else out_edges
            ), dict(entry_times)
            queue = sorted((time, node) for node, time in best_times.items())
            while queue and queue[0][0] < bound:
                time, node = heapq.heappop(queue)
                if time > best_times[node]:
                    continue
                if time > effective_horizon:
                    results += [(*key, *entry, True) for entry in entry_times.items()]
                    break
                if node == destination:
                    bound = time
                if node == destination or node in exits:
                    results.append((*key, node, time, False))
                for dst, cost in adjacency[node]:
                    if (arrival := time + cost) < best_times.get(dst, bound):
                        best_times[dst] = arrival
                        heapq.heappush(queue, (arrival, dst))

        columns = list(zip(*results, strict=True))
        return pa.table(columns, schema=schema) if results else schema.empty_table()

    return search_batch
