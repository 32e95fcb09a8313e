"""Traversal statistics per link and tumbling window.

All statistics derive from *summaries*: partial aggregates of counts, sums, minima and maxima. Spark
combines these map-side, so the rows shuffled for a hot link are bounded by its window count.
Summaries also merge exactly across batches and into longer windows; means are computed last.

Nulls are ignored, and all-null input gives null. NaN sorts highest and propagates to sums and
means.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    try_subtract,
)

from linktime.columns import (
    LABEL,
    LEVELS,
    WINDOW_KEY,
    WINDOW_STAT_NAMES,
    traffic_columns,
)
from linktime.functions.clock import (
    WINDOW_SECONDS,
    Duration,
    duration_seconds,
    window_start,
)
from linktime.schemas import require_columns
from linktime.settings import get_parallelism

# Default window durations to compare, in seconds.
STUDY_DURATIONS = (100, 300, 900, 3600)

# Target rows per task. Spark sizes tasks by compressed bytes, and does so before the summaries are
# exploded by duration.
_PIECES_PER_TASK = 400_000


def assign_windows(
    traversals: DataFrame, duration: Duration = WINDOW_SECONDS
) -> DataFrame:
    """Add ``window_start`` based on ``leave_time``, and drop rows where either is null."""
    windowed = traversals.withColumn(
        "window_start", window_start("leave_time", duration)
    )
    return windowed.filter(
        col("leave_time").isNotNull() & col("window_start").isNotNull()
    )


def window_travel_time(
    traversals: DataFrame, duration: Duration = WINDOW_SECONDS
) -> DataFrame:
    """Compute the label (mean travel time) and ``traversal_count`` per link and window."""
    return (
        assign_windows(traversals, duration)
        .groupBy(*WINDOW_KEY)
        .agg(count("*").alias("traversal_count"), avg(LABEL).alias(LABEL))
    )


def window_feature_stats(
    traversals: DataFrame, duration: Duration = WINDOW_SECONDS, levels: int = LEVELS
) -> DataFrame:
    """Compute the label and five statistics of each traffic column per link and window.

    Requires a single shuffle.
    """
    return finish_summaries(
        summarize_windows(traversals, duration, levels), duration, levels
    )


def window_stats_by_duration(
    traversals: DataFrame,
    durations: Sequence[Duration] = STUDY_DURATIONS,
    levels: int = LEVELS,
) -> DataFrame:
    """Compute ``window_feature_stats`` for several durations, keyed by ``duration`` in seconds.

    Traversals are aggregated once, using the greatest common divisor of the durations as the window
    size. One more shuffle partitions the summaries by link, so every duration is rolled up within
    a partition. The partition count scales with the traversal count to keep task size bounded.
    """
    window_sizes = sorted({duration_seconds(duration) for duration in durations})
    min_partitions = math.ceil(
        traversals.count() * len(window_sizes) / _PIECES_PER_TASK
    )
    start = col("window_start")
    exploded = (
        summarize_windows(traversals, math.gcd(*window_sizes), levels)
        .repartition(
            max(min_partitions, get_parallelism(traversals.sparkSession)), "link_id"
        )
        .withColumn("duration", explode(lit(window_sizes)))
        .withColumn("window_start", try_subtract(start, pmod(start, col("duration"))))
    )
    combined = combine_summaries(exploded, levels, ["duration", *WINDOW_KEY])
    return combined.selectExpr("duration", *_finished("duration", levels))


def summarize_windows(
    traversals: DataFrame, duration: Duration = WINDOW_SECONDS, levels: int = LEVELS
) -> DataFrame:
    """Aggregate traversals into one summary per link and window."""
    required_cols = ["link_id", "leave_time", LABEL, *traffic_columns(levels)]
    require_columns(traversals, required_cols, "traversals")
    aggs = [
        expr(f"{stat}({name}) AS {stat}_{name}")
        for stat, name in _summary_parts(levels)
    ]
    typed = traversals.selectExpr(
        "bigint(link_id) AS link_id",
        *(f"double({name}) AS {name}" for name in required_cols[1:]),
    )
    return (
        assign_windows(typed, duration)
        .groupBy(*WINDOW_KEY)
        .agg(count("*").alias("traversal_count"), *aggs)
    )


def combine_summaries(
    summaries: DataFrame, levels: int = LEVELS, keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Merge summaries into a single summary per key."""
    aggs = [
        expr(f"{'sum' if stat == 'count' else stat}({stat}_{name}) AS {stat}_{name}")
        for stat, name in _summary_parts(levels)
    ]
    return summaries.groupBy(*keys).agg(
        F.sum("traversal_count").alias("traversal_count"), *aggs
    )


def finish_summaries(
    summaries: DataFrame, duration: Duration = WINDOW_SECONDS, levels: int = LEVELS
) -> DataFrame:
    """Compute the final window statistics from summaries."""
    return summaries.selectExpr(*_finished(str(duration_seconds(duration)), levels))


def summary_schema(levels: int = LEVELS, by_statistic: bool = False) -> str:
    """Return the summary schema as a DDL string.

    ``by_statistic`` lists all counts, then all sums, minima and maxima. This greatly improves
    shuffle compression: the counts differ only because of nulls, and in a low-traffic window the
    sums, minima and maxima repeat the same sequence of values.
    """
    pairs = _summary_parts(levels)
    if by_statistic:
        pairs.sort(key=lambda pair: ("count", "sum", "min", "max").index(pair[0]))
    fields = [
        f"{stat}_{name} {'bigint' if stat == 'count' else 'double'}"
        for stat, name in pairs
    ]
    return ", ".join(
        ["link_id bigint", "window_start bigint", "traversal_count bigint", *fields]
    )


def _summary_parts(levels: int) -> list[tuple[str, str]]:
    """Return the (aggregate, traversal column) pairs that make up a summary."""
    traffic_pairs = [
        (stat, name)
        for name in traffic_columns(levels)
        for stat in ("count", "sum", "min", "max")
    ]
    return [("count", LABEL), ("sum", LABEL), *traffic_pairs]


def _finished(seconds: str, levels: int) -> list[str]:
    """Build the SQL select list that computes final statistics from summaries.

    ``seconds`` is a SQL expression for the window duration.
    """

    def build_stat_expr(stat: str, name: str) -> str:
        is_mean = stat in ("avg", "mean")
        return f"try_divide(sum_{name}, count_{name})" if is_mean else f"{stat}_{name}"

    return [
        *WINDOW_KEY,
        f"try_add(window_start, {seconds}) AS window_end",
        "traversal_count",
        f"{build_stat_expr('mean', LABEL)} AS {LABEL}",
        *(
            f"{build_stat_expr(stat, name)} AS {stat}_{name}"
            for name in traffic_columns(levels)
            for stat in WINDOW_STAT_NAMES
        ),
    ]
