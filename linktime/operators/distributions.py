"""Exact and approximate travel time quantiles, and approximate distinct vehicle counts."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)

from linktime.columns import LABEL
from linktime.functions.clock import hour_index
from linktime.functions.draws import hash_randint
from linktime.functions.numbers import is_finite, is_positive
from linktime.operators.skew import find_skewed_keys, with_running_total
from linktime.operators.traversals import filter_finite_times
from linktime.sources.scratch import materialize

# Bound the merge fan-in: a task merges sketches from at most this many tasks, or one link group.
_TASKS_PER_PART = 256
_LINK_GROUPS = 256


@dataclass(frozen=True)
class Sketch:
    """A mergeable sketch, defined by its ``build`` and ``merge`` aggregates and its ``size``."""

    build: Callable[[str, int], Column]
    merge: Callable[[str, int], Column]
    size: int

    def in_parts(
        self, df: DataFrame, keys: Sequence[str | Column], value_col: str
    ) -> DataFrame:
        """Build a partial ``sketch`` and ``rows`` count per key and group of input partitions."""
        partition_group = floor(spark_partition_id() / _TASKS_PER_PART)
        grouped = df.withColumn("part", partition_group).groupBy(*keys, "part")
        return grouped.agg(
            count("*").alias("rows"), self.build(value_col, self.size).alias("sketch")
        )

    def merged(self, partials: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
        """Merge partial sketches into one ``sketch`` and ``rows`` count per key."""
        sketch = self.merge("sketch", self.size).alias("sketch")
        return partials.groupBy(*keys).agg(F.sum("rows").alias("rows"), sketch)


# Exact up to the sketch size, with a normalized rank error of about 1/3,000 beyond it.
QUANTILE_SKETCH = Sketch(kll_sketch_agg_double, kll_merge_agg_double, 8192)

# Keeps the 2**13 smallest hashes: exact up to that cardinality, with about 1.1% error beyond it.
DISTINCT_SKETCH = Sketch(theta_sketch_agg, theta_union_agg, 13)


def sketched_quantiles(probabilities: Iterable[float]) -> Column:
    """Extract an array of quantiles from the ``sketch`` column of a ``QUANTILE_SKETCH``."""
    return kll_sketch_get_quantile_double("sketch", lit(list(probabilities)))


def exact_quantiles(
    df: DataFrame, key_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``row_count``, ``mean`` and the named, linearly interpolated quantiles per key.

    Spark's ``percentile`` holds a group's values in memory. This ranks the distinct values by a
    running count instead, which can spill to disk and splits a skewed key across many tasks.
    """
    frequency = col("copies")
    cumulative_count = col("running_total")

    def get_value_at(rank: Column) -> Column:
        return F.max(
            when(
                (cumulative_count - frequency <= rank) & (rank < cumulative_count),
                col(value_col),
            )
        )

    def compute_quantile(probability: float) -> Column:
        rank = probability * (col("group_total") - 1)
        lower = get_value_at(floor(rank))
        upper = get_value_at(ceil(rank))
        return lower + F.max(rank - floor(rank)) * (upper - lower)

    counts = df.groupBy(key_col, value_col).agg(count("*").alias("copies"))
    counts = materialize(counts, "value-counts")
    ranked = with_running_total(
        counts, [key_col], [value_col], frequency, find_skewed_keys(counts, [key_col])
    )
    return ranked.groupBy(key_col).agg(
        F.sum(frequency).alias("row_count"),
        (F.sum(frequency * col(value_col)) / F.sum(frequency)).alias("mean"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def travel_time_reliability(traversals: DataFrame) -> DataFrame:
    """Compute each link's exact median, 95th percentile and ``planning_ratio`` (p95 / p50)."""
    valid_traversals = traversals.filter(is_positive(LABEL))
    return (
        exact_quantiles(valid_traversals, "link_id", LABEL, {"p50": 0.5, "p95": 0.95})
        .withColumnsRenamed({"row_count": "traversal_count", "mean": "mean_time"})
        .withColumn("planning_ratio", try_divide("p95", "p50"))
    )


def approx_travel_time_quantiles(traversals: DataFrame) -> DataFrame:
    """Estimate ``p50``, ``p90`` and ``p99`` travel times per link, per hour and network-wide."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = sketched_quantiles(probabilities.values())
    quantile_cols = {name: quantiles[index] for index, name in enumerate(probabilities)}
    return (
        _build_sketches_by_scope(
            filter_finite_times(traversals), LABEL, QUANTILE_SKETCH
        )
        .withColumns(quantile_cols)
        .drop("sketch")
    )


def approx_distinct_vehicles(traversals: DataFrame) -> DataFrame:
    """Estimate the distinct ``vehicle_count`` per link, per hour and network-wide.

    A theta sketch depends only on the set of IDs, so duplicates and row order do not affect it.
    """
    valid_traversals = traversals.filter(
        is_finite("leave_time") & (col("vehicle_id") != "")
    )
    sketches = _build_sketches_by_scope(valid_traversals, "vehicle_id", DISTINCT_SKETCH)
    return sketches.withColumn("vehicle_count", theta_sketch_estimate("sketch")).drop(
        "sketch"
    )


def _build_sketches_by_scope(
    traversals: DataFrame, value_col: str, sketch: Sketch
) -> DataFrame:
    """Build per-link, per-hour and network-wide sketches from a single pass by link and hour.

    Hourly and network-wide sketches are first merged within hash buckets of links, so no single
    task receives every sketch.
    """
    hour = hour_index("leave_time").alias("hour")
    scopes = "stack(3, 'link', bigint(link_id), 'hour', hour, 'network', 0L) AS (scope, scope_id)"
    partials = sketch.in_parts(traversals, ["link_id", hour], value_col).selectExpr(
        "*", scopes
    )
    keys = ["scope", "scope_id"]
    bucket_sketches = sketch.merged(
        partials, [*keys, hash_randint(_LINK_GROUPS, 0, "link_id")]
    )
    return sketch.merged(bucket_sketches, keys).withColumnRenamed(
        "rows", "traversal_count"
    )
