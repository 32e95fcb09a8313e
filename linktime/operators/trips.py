"""Vehicle movements across links: turn statistics and trip sessionization."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    first,
    lead,
    lit,
    struct,
    when,
)

from linktime.columns import HOURLY_LABEL
from linktime.functions.clock import hour_index, window_index
from linktime.functions.numbers import is_finite
from linktime.operators.skew import skew_join
from linktime.sources.scratch import materialize

# A vehicle that is inactive for longer than this many seconds starts a new trip.
TRIP_GAP = 300

CROSSING_ORDER = ("enter_time", "leave_time", "link_id")
CROSSING_KEY = ("vehicle_id", *CROSSING_ORDER)


def vehicle_crossings(traversals: DataFrame) -> DataFrame:
    """Return distinct crossings with a non-empty vehicle ID and a finite, non-negative duration."""
    return _filter_valid_crossings(traversals).select(*CROSSING_KEY).distinct()


def turn_travel_times(traversals: DataFrame) -> DataFrame:
    """Compute the turn count, turn share and mean crossing time per link and next link.

    A turn is a crossing whose leave time equals the enter time of the vehicle's next crossing.
    """
    turns = (
        _with_next_crossing(vehicle_crossings(traversals))
        .filter(col("next.enter_time") == col("leave_time"))
        .groupBy(
            col("link_id").alias("from_link"), col("next.link_id").alias("to_link")
        )
        .agg(
            count("*").alias("turn_count"),
            avg(col("leave_time") - col("enter_time")).alias("mean_time"),
        )
    )
    # After aggregation there is one row per outgoing link, so busy links do not skew this window.
    total_turns = F.sum("turn_count").over(Window.partitionBy("from_link"))
    return turns.withColumn("turn_share", col("turn_count") / total_turns)


def build_trip_segments(crossings: DataFrame, gap: int = TRIP_GAP) -> DataFrame:
    """Aggregate crossings into partial trips for ``merge_trip_segments``.

    ``first`` and ``last`` hold each segment's earliest and latest crossings.
    """
    crossing = struct(*CROSSING_ORDER)
    return (
        _group_by_time_slot(crossings, gap)
        .agg(
            F.min("enter_time").alias("trip_start"),
            F.max("leave_time").alias("trip_end"),
            count("*").alias("crossing_count"),
            F.min(crossing).alias("first"),
            F.max(crossing).alias("last"),
        )
        .drop("slot")
    )


def merge_trip_segments(segments: DataFrame, gap: int = TRIP_GAP) -> DataFrame:
    """Merge segments into trips. The output can be merged again with later segments."""
    return (
        _group_by_trip(segments, gap)
        .agg(
            F.min("trip_start").alias("trip_start"),
            F.max("trip_end").alias("trip_end"),
            F.sum("crossing_count").alias("crossing_count"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .drop("trip")
    )


def with_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Replace ``first`` and ``last`` with ``origin_link`` and ``destination_link``."""
    endpoints = {
        "origin_link": col("first.link_id"),
        "destination_link": col("last.link_id"),
    }
    return trips.withColumns(endpoints).drop("first", "last")


def vehicle_trips(traversals: DataFrame, gap: int = TRIP_GAP) -> DataFrame:
    """Return one row per trip with its start, end, crossing count, origin and destination."""
    segments = build_trip_segments(vehicle_crossings(traversals), gap)
    return with_trip_endpoints(merge_trip_segments(segments, gap))


def trips_over_links(
    traversals: DataFrame, links: DataFrame, gap: int = TRIP_GAP
) -> DataFrame:
    """Return the start, origin and destination of trips that cross any ``link_id`` in ``links``."""
    link_flags = links.select("link_id", lit(True).alias("is_listed")).distinct()
    crossings = skew_join(
        _filter_valid_crossings(traversals), link_flags, ["link_id"], "left"
    )
    segments = _group_by_time_slot(crossings, gap).agg(
        F.min("enter_time").alias("trip_start"),
        F.max("leave_time").alias("trip_end"),
        F.min(struct(*CROSSING_ORDER)).alias("first"),
        F.max(struct(*CROSSING_ORDER)).alias("last"),
        bool_or("is_listed").alias("is_listed"),
    )
    trips = _group_by_trip(segments, gap).agg(
        *(F.min(name).alias(name) for name in ("trip_start", "first")),
        *(F.max(name).alias(name) for name in ("last", "is_listed")),
    )
    return with_trip_endpoints(trips.filter("is_listed")).drop("trip", "is_listed")


def trip_time_estimates(
    traversals: DataFrame, hourly: DataFrame, gap: int = TRIP_GAP
) -> DataFrame:
    """Sum the hourly link estimates and the actual travel times for each trip.

    Both sums include only crossings whose link and hour have an estimate in ``hourly``.
    """
    estimates = (
        hourly.dropna(subset=["link", "hour"])
        .filter(is_finite(HOURLY_LABEL))
        .groupBy(col("link").alias("link_id"), col("hour").cast("bigint").alias("hour"))
        .agg(avg(HOURLY_LABEL).alias("estimate"))
    )
    crossings = _filter_valid_crossings(traversals).withColumn(
        "hour", hour_index("leave_time")
    )
    joined = skew_join(
        crossings, materialize(estimates, "hourly-times"), ["link_id", "hour"], "left"
    )
    actual_time = when(
        col("estimate").isNotNull(), col("leave_time") - col("enter_time")
    )
    aggs = {
        "crossing_count": count("*"),
        "estimated_count": count("estimate"),
        "actual_time": F.sum(actual_time),
        "estimated_time": F.sum("estimate"),
    }
    segments = _group_by_time_slot(
        joined.select(*CROSSING_KEY, "estimate").distinct(), gap
    ).agg(
        F.min("enter_time").alias("trip_start"),
        F.max("leave_time").alias("trip_end"),
        *(expr.alias(name) for name, expr in aggs.items()),
    )
    return (
        _group_by_trip(segments, gap)
        .agg(
            F.min("trip_start").alias("trip_start"),
            *(F.sum(name).alias(name) for name in aggs),
        )
        .drop("trip")
    )


def _filter_valid_crossings(traversals: DataFrame) -> DataFrame:
    return traversals.filter(
        (col("vehicle_id") != "")
        & is_finite("enter_time", "leave_time")
        & (col("enter_time") <= col("leave_time"))
    )


def _with_next_crossing(crossings: DataFrame) -> DataFrame:
    """Add the vehicle's ``next`` crossing, or null if there is none.

    Crossings are sorted within time slots. Only the first and last of each slot are sorted per
    vehicle, which avoids partition skew when a whole fleet shares one vehicle ID.
    """
    crossing = struct(*CROSSING_ORDER)
    by_slot = Window.partitionBy("vehicle_id", "slot").orderBy(*CROSSING_ORDER)
    by_vehicle = Window.partitionBy("vehicle_id").orderBy(*CROSSING_ORDER)
    ordered = crossings.withColumn(
        "slot", window_index("enter_time", TRIP_GAP)
    ).withColumns(
        {
            "next": lead(crossing).over(by_slot),
            "first_of_slot": first(crossing).over(by_slot),
        }
    )
    is_last = col("next").isNull()
    slot_ends = ordered.filter(is_last).withColumn(
        "next", lead("first_of_slot").over(by_vehicle)
    )
    return ordered.filter(~is_last).union(slot_ends).drop("slot", "first_of_slot")


def _group_by_time_slot(crossings: DataFrame, gap: int) -> GroupedData:
    """Group crossings by vehicle and time slot of ``gap`` seconds.

    Crossings that enter in the same slot always belong to the same trip, so they can be
    pre-aggregated before sorting. A vehicle ID shared by a whole fleet reduces to one row per slot.
    """
    return crossings.groupBy(
        "vehicle_id", window_index("enter_time", gap).alias("slot")
    )


def _group_by_trip(segments: DataFrame, gap: int) -> GroupedData:
    """Sessionize segments and group them by vehicle and trip.

    A new trip begins when a segment starts more than ``gap`` seconds after all earlier ones end.
    """
    by_vehicle = Window.partitionBy("vehicle_id").orderBy("trip_start")
    max_prev_end = F.max("trip_end").over(
        by_vehicle.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn("sets_off", col("trip_start") - max_prev_end > gap)
        .withColumn("trip", count_if("sets_off").over(by_vehicle))
        .groupBy("vehicle_id", "trip")
    )
