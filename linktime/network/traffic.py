"""Upstream and downstream vehicle counts per link, derived from raw enter and leave times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from linktime import columns
from linktime.columns import DIRECTIONS, LEVELS
from linktime.functions.clock import (
    WINDOW_SECONDS,
    Duration,
    duration_seconds,
    window_index,
)
from linktime.functions.numbers import is_finite
from linktime.network.levels import Neighbourhoods
from linktime.operators.windows import assign_windows
from linktime.sources.scratch import materialize

# Crossing intervals are range-joined to ticks using bins (cells) of 1, 16, 256, ... ticks.
_CELL_BITS = 4

# A block is 512 ticks, which bounds the length of the arrays collected per block.
_BLOCK_BITS = 9


def neighbourhood_traffic_by_level(
    traversals: DataFrame,
    link_nodes: DataFrame,
    duration: Duration = WINDOW_SECONDS,
    levels: int = LEVELS,
) -> DataFrame:
    """For each link and window with traffic, count active crossings per level at window start.

    Window starts are called *ticks*. Vehicles are counted per link and tick, then pre-aggregated
    per node before being joined to the nodes whose neighbourhoods include them. The counts compress
    so well that the planner would broadcast them, so the joins here use sort-merge hints.
    """
    seconds = duration_seconds(duration)
    neighbourhoods = Neighbourhoods.of(link_nodes, levels)
    crossing_counts = materialize(
        _count_crossings_by_tick_span(traversals, seconds), "stays"
    )
    occupancy = materialize(_vehicles_at_ticks(crossing_counts), "occupancy")
    windows = materialize(
        crossing_counts.select("link_id", "tick")
        .distinct()
        .join(occupancy.hint("merge"), ["link_id", "tick"], "left")
        .na.fill(0, "vehicles")
        .join(neighbourhoods.links.hint("merge"), "link_id"),
        "link-windows",
    )
    neighbour_count_exprs = (
        expr(
            f"max(coalesce(level_{level}, 0) - if(own_level = {level}, vehicles, 0))"
            f" FILTER (WHERE side = {side})"
        ).alias(columns.level_column(level, "Total", "Veh", direction))
        for side, direction in enumerate(DIRECTIONS)
        for level in columns.level_numbers(levels)
    )
    level_counts = _count_neighbourhood_vehicles(
        occupancy, windows, neighbourhoods, levels
    )
    return (
        windows.join(level_counts.hint("merge"), ["side", "anchor", "tick"], "left")
        .groupBy("link_id", (col("tick") * seconds).alias("window_start"))
        .agg(*neighbour_count_exprs)
    )


def _count_neighbourhood_vehicles(
    occupancy: DataFrame,
    windows: DataFrame,
    neighbourhoods: Neighbourhoods,
    levels: int,
) -> DataFrame:
    """Count vehicles per anchor and level, at the ticks that the anchor has in ``windows``.

    A count can fan out to dozens of anchors, most of which do not need it. Counts are therefore
    shuffled as one array per block of ticks, then exploded and filtered to the required ticks.
    """
    block = shiftright("tick", _BLOCK_BITS).alias("block")
    counts_by_block = (
        occupancy.join(neighbourhoods.ends.hint("merge"), "link_id")
        .groupBy("side", "gateway", "tick")
        .agg(F.sum("vehicles").alias("vehicles"))
        .groupBy("side", "gateway", block)
        .agg(collect_list(struct("tick", "vehicles")).alias("series"))
        .selectExpr(
            "side",
            "gateway",
            "block",
            "series.tick AS ticks",
            "series.vehicles AS counts",
        )
    )
    required_ticks = windows.groupBy("side", "anchor", block).agg(
        collect_set("tick").alias("asked")
    )
    vehicles = col("counts")[col("index")]
    return (
        neighbourhoods.in_reach(counts_by_block.hint("merge"))
        .join(required_ticks.hint("merge"), ["side", "anchor", "block"])
        .select("*", posexplode("ticks").alias("index", "tick"))
        .filter(array_contains("asked", col("tick")))
        .groupBy("side", "anchor", "block", "tick")
        .agg(
            *(
                F.sum(when(col("level") == level, vehicles)).alias(f"level_{level}")
                for level in columns.level_numbers(levels)
            )
        )
    )


def _count_crossings_by_tick_span(traversals: DataFrame, seconds: int) -> DataFrame:
    """Count distinct crossings by link, leave-time ``tick`` and the range of ticks they span."""
    return (
        assign_windows(traversals.filter(is_finite("enter_time")), seconds)
        .select("link_id", "vehicle_id", "enter_time", "leave_time")
        .distinct()
        .groupBy(
            "link_id",
            window_index("leave_time", seconds).alias("tick"),
            ceil(col("enter_time") / seconds).alias("first_tick"),
            (ceil(col("leave_time") / seconds) - 1).alias("last_tick"),
        )
        .agg(count("*").alias("vehicles"))
    )


def _vehicles_at_ticks(crossing_counts: DataFrame) -> DataFrame:
    """Count the ``vehicles`` on each link at every ``tick`` present in ``crossing_counts``.

    Exploding each interval into ticks would let one corrupt timestamp produce billions of rows.
    This uses a binned range join instead: each interval gets a bin size at which it covers at most
    17 bins, and is joined to the observed ticks in those bins.
    """
    length = "greatest(double(last_tick) - first_tick + 1, 1)"
    shift = (
        f"least(int(log2({length}) / {_CELL_BITS}) * {_CELL_BITS}, {64 - _CELL_BITS})"
    )
    binned_spans = (
        crossing_counts.filter("first_tick <= last_tick")
        .selectExpr(
            "link_id", "first_tick", "last_tick", "vehicles", f"{shift} AS shift"
        )
        .withColumn(
            "cell", expr("explode(sequence(first_tick >> shift, last_tick >> shift))")
        )
    )
    binned_ticks = (
        crossing_counts.select("tick")
        .distinct()
        .withColumn("shift", explode(lit(list(range(0, 64, _CELL_BITS)))))
        .withColumn("cell", expr("tick >> shift"))
    )
    return (
        binned_spans.join(binned_ticks, ["shift", "cell"])
        .filter(col("tick").between(col("first_tick"), col("last_tick")))
        .groupBy("link_id", "tick")
        .agg(F.sum("vehicles").alias("vehicles"))
    )
