"""Congestion metrics by link and time period.

The baseline is a link's *free-flow time*: its length divided by its free speed. Links without one
in their metadata are excluded. Where possible, traversals are aggregated before the metadata join
so that the busiest link does not cause join skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from linktime.columns import LABEL, ratio_columns
from linktime.functions.clock import (
    HOUR,
    HOURS_PER_RUN,
    WINDOW_SECONDS,
    Duration,
    duration_seconds,
    hour_index,
    window_index,
)
from linktime.functions.moments import correlation, variance, varies
from linktime.functions.numbers import is_finite, zero_if_missing
from linktime.operators.evaluation import regression_metrics
from linktime.operators.metadata import flow_capacity_ratios, free_flow_times
from linktime.operators.ranking import top_rows
from linktime.operators.skew import skew_join
from linktime.operators.traversals import (
    filter_positive_travel_times,
    filter_finite_times,
)
from linktime.operators.windows import window_travel_time

# A link is congested when its travel time is at least this multiple of its free-flow time.
CONGESTION_FACTOR = 2.0
BOTTLENECKS = 100

_SWEEP_SECONDS = 300


def is_congested(factor: float = CONGESTION_FACTOR) -> Column:
    """Return the congestion predicate ``travel_time >= factor * free_flow_time``."""
    return col(LABEL) >= factor * col("free_flow_time")


def slowdown() -> Column:
    """Return the ratio of the ``travel_time`` column to the ``free_flow_time`` column."""
    return try_divide(LABEL, "free_flow_time").alias("slowdown")


def hourly_travel_time(traversals: DataFrame, clock: str = "leave_time") -> DataFrame:
    """Compute ``traversal_count`` and mean ``travel_time`` per link and hour.

    ``clock`` names the time column from which the hour is derived.
    """
    return traversals.groupBy("link_id", hour_index(clock).alias("hour")).agg(
        count("*").alias("traversal_count"), avg(LABEL).alias(LABEL)
    )


def free_flow_baseline_metrics(
    traversals: DataFrame, metadata: DataFrame, duration: Duration = WINDOW_SECONDS
) -> DataFrame:
    """Compute regression metrics for a baseline that predicts free-flow time for every window."""
    windows = window_travel_time(filter_finite_times(traversals), duration)
    return regression_metrics(
        windows.join(free_flow_times(metadata), "link_id"), prediction="free_flow_time"
    )


def travel_time_lookup_table(
    traversals: DataFrame, metadata: DataFrame, hours: int = HOURS_PER_RUN
) -> DataFrame:
    """Return a travel time per link and hour, with a ``basis`` of observed, free_flow or unknown."""
    basis = (
        when(col(LABEL).isNotNull(), "observed")
        .when(col("free_flow_time").isNotNull(), "free_flow")
        .otherwise("unknown")
    )
    return (
        metadata.select("link_id")
        .join(free_flow_times(metadata), "link_id", "left")
        .withColumn("hour", explode(sequence(lit(0), lit(hours - 1))))
        .join(
            hourly_travel_time(filter_positive_travel_times(traversals)),
            ["link_id", "hour"],
            "left",
        )
        .select(
            "link_id",
            "hour",
            coalesce("traversal_count", lit(0)).alias("traversal_count"),
            coalesce(LABEL, "free_flow_time").alias(LABEL),
            basis.alias("basis"),
        )
    )


def network_congestion_by_hour(traversals: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute network-wide vehicle kilometres, vehicle hours, speed and slowdown per hour."""

    def weighted_sum(value_col: str) -> Column:
        return F.sum(col("traversal_count") * col(value_col))

    kilometres = weighted_sum("length") / 1000
    hours = weighted_sum(LABEL) / HOUR
    return (
        hourly_travel_time(filter_positive_travel_times(traversals))
        .join(free_flow_times(metadata), "link_id")
        .groupBy("hour")
        .agg(
            F.sum("traversal_count").alias("traversal_count"),
            count("*").alias("link_count"),
            kilometres.alias("vehicle_km"),
            hours.alias("vehicle_hours"),
            try_divide(kilometres, hours).alias("speed_kmh"),
            try_divide(weighted_sum(LABEL), weighted_sum("free_flow_time")).alias(
                "slowdown"
            ),
        )
    )


def bottleneck_links(
    traversals: DataFrame, metadata: DataFrame, k: int = BOTTLENECKS
) -> DataFrame:
    """Return the top ``k`` links by total delay, with their first-level flow-capacity ratio."""
    (ratio_col,) = ratio_columns(levels=1)
    travel_times = traversals.filter(is_finite(LABEL)).select("link_id", LABEL)
    delay = greatest(col(LABEL) - col("free_flow_time"), lit(0.0))
    delays = (
        skew_join(travel_times, free_flow_times(metadata), ["link_id"])
        .groupBy("link_id")
        .agg(count("*").alias("traversal_count"), F.sum(delay).alias("total_delay"))
        .filter(col("total_delay") > 0)
    )
    ratios = flow_capacity_ratios(metadata, levels=1).select(
        "link_id", zero_if_missing(col(ratio_col)).alias(ratio_col)
    )
    top_links = top_rows(delays, [desc("total_delay"), "link_id"], k).join(
        ratios, "link_id"
    )
    return top_links.select(
        "link_id", "position", "traversal_count", "total_delay", ratio_col
    )


def congestion_episodes(
    traversals: DataFrame,
    metadata: DataFrame,
    duration: Duration = WINDOW_SECONDS,
    factor: float = CONGESTION_FACTOR,
) -> DataFrame:
    """Merge each link's consecutive congested windows into episodes."""
    seconds = duration_seconds(duration)
    # Gaps and islands: window_start - rank * seconds is constant within a consecutive run. The
    # ranking processes one row per time window, regardless of how many vehicles used the link.
    rank = row_number().over(Window.partitionBy("link_id").orderBy("window_start"))
    return (
        window_travel_time(filter_finite_times(traversals), seconds)
        .join(free_flow_times(metadata), "link_id")
        .filter(is_congested(factor))
        .withColumn("run", col("window_start") - rank.cast("bigint") * seconds)
        .groupBy("link_id", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            (F.max("window_start") + seconds).alias("episode_end"),
            F.sum("traversal_count").alias("traversal_count"),
            F.max(LABEL).alias("peak_travel_time"),
        )
        .drop("run")
    )


def link_delay_curves(traversals: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of travel time on vehicle count for each link.

    The fit is undefined for a constant vehicle count. A constant travel time gives a zero slope
    and a null R2.
    """
    occupancy_col = "vehicles_on_road"
    covariance = when(varies(LABEL), covar_pop(occupancy_col, LABEL)).otherwise(0.0)
    mean_time = when(varies(LABEL), avg(LABEL)).otherwise(F.min(LABEL))
    slope = try_divide(covariance, variance(occupancy_col))
    return (
        traversals.filter(is_finite(LABEL, occupancy_col))
        .groupBy("link_id")
        .agg(
            count("*").alias("traversal_count"),
            slope.alias("slope"),
            (mean_time - slope * avg(occupancy_col)).alias("intercept"),
            F.pow(correlation(occupancy_col, LABEL), 2).alias("r2"),
        )
    )


def link_peak_occupancy(traversals: DataFrame) -> DataFrame:
    """Compute each link's peak concurrent vehicle count alongside its reported peak.

    The running sum of occupancy changes is partitioned into slots of a few minutes, spreading a
    busy link over hundreds of tasks. Each slot's peak is then offset by its initial occupancy.
    """
    slot_window = Window.partitionBy("link_id", "slot").orderBy("time")
    preceding_slots = (
        Window.partitionBy("link_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_occupancy = coalesce(F.sum("change").over(preceding_slots), lit(0))
    running_counts = (
        _occupancy_changes(traversals)
        .withColumn("slot", window_index("time", _SWEEP_SECONDS))
        .withColumn("vehicles", F.sum("change").over(slot_window))
    )
    slot_peaks = _aggregate_peaks(running_counts, "link_id", "slot")
    link_peaks = _aggregate_peaks(
        slot_peaks.withColumn("vehicles", col("vehicles") + initial_occupancy),
        "link_id",
    )
    return link_peaks.select(
        "link_id",
        "crossing_count",
        col("vehicles").alias("peak_vehicles"),
        col("time").alias("peak_time"),
        "reported_peak",
    )


def _occupancy_changes(traversals: DataFrame) -> DataFrame:
    """Sum ``change`` per link and timestamp: each distinct crossing is +1 on entry, -1 on exit."""
    enter = col("enter_time")
    leave = col("leave_time")
    reported = when(is_finite("vehicles_on_road"), col("vehicles_on_road"))
    return (
        traversals.filter(is_finite("enter_time", "leave_time") & (enter < leave))
        .groupBy("link_id", "vehicle_id", enter, leave)
        .agg(F.max(reported).alias("reported"))
        .selectExpr(
            "link_id",
            "reported",
            "stack(2, enter_time, 1, leave_time, -1) (time, change)",
        )
        .groupBy("link_id", "time")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("crossing_count"),
            F.max("reported").alias("reported_peak"),
        )
    )


def _aggregate_peaks(periods: DataFrame, *keys: str) -> DataFrame:
    """Roll up periods by ``keys``, keeping the maximum ``vehicles`` and its earliest ``time``."""
    max_vehicles = F.max("vehicles").over(Window.partitionBy(*keys))
    return (
        periods.withColumn("is_peak", col("vehicles") == max_vehicles)
        .groupBy(*keys)
        .agg(
            F.max("vehicles").alias("vehicles"),
            F.min(when(col("is_peak"), col("time"))).alias("time"),
            F.sum("change").alias("change"),
            F.sum("crossing_count").alias("crossing_count"),
            F.max("reported_peak").alias("reported_peak"),
        )
    )
