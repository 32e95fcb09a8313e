"""Skew-aware joins and running totals that stay parallel when a few keys hold most of the rows.

Aggregations need no skew handling because Spark partially aggregates before the shuffle. Joins and
window functions, however, send all rows of a key to one task. This module detects skewed keys by
counting, then processes them separately with exact results. Without skew, the count is the only
overhead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from linktime.functions.numbers import quoted
from linktime.settings import (
    MAX_BROADCAST_BYTES,
    MIN_SPLIT_ROWS,
    get_parallelism,
    get_shuffle_partitions,
)
from linktime.sources.scratch import materialize

# Estimated size of a narrow numeric row in a broadcast hash table, and of each additional value.
_ROW_BYTES = 64
_VALUE_BYTES = 8

_PART = "_part"


@dataclass(frozen=True)
class SkewedKeys:
    """Hashed values of ``columns`` with too many rows for one task, and how many tasks they need."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    tasks_needed: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def match(self) -> Column:
        """True for rows with a skewed key. A hash collision only treats a regular key as skewed."""
        return expr(
            f"{_key_hash(self.columns)} IN ({', '.join(f'{h}L' for h in self.hashes)})"
        )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Find keys whose row count exceeds half the average shuffle partition size.

    There are at most twice as many such keys as shuffle partitions, regardless of table size.
    """
    spark, total_rows = df.sparkSession, df.count()
    threshold = max(
        MIN_SPLIT_ROWS.of(spark),
        math.ceil(total_rows / (2 * get_shuffle_partitions(spark))),
    )
    if total_rows <= threshold:
        return SkewedKeys(tuple(keys))
    key_counts = df.groupBy(expr(_key_hash(keys))).count()
    skewed_counts = dict(key_counts.filter(col("count") > threshold).collect())
    return SkewedKeys(
        tuple(keys),
        tuple(sorted(skewed_counts)),
        math.ceil(sum(skewed_counts.values()) / threshold),
    )


def fits_broadcast(df: DataFrame, extra_values: int = 0) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast limit.

    Triggers a count. Each row is assumed to hold a few numbers plus ``extra_values`` more.
    """
    row_bytes = _ROW_BYTES + _VALUE_BYTES * extra_values
    return df.count() * row_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def apply_join_hint(df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Hint a broadcast join if ``fits_broadcast`` allowed it, and a sort-merge join otherwise.

    The planner uses compressed file sizes and assumes one element per array, so its size estimates
    are unreliable for wide rows.
    """
    return df.hint("broadcast" if can_broadcast else "merge")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table with too few partitions for the cluster, before expensive per-row work.

    A table with enough files or splits is returned unchanged.
    """
    min_partitions = get_parallelism(df.sparkSession)
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def skew_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``facts`` to a narrow ``dimension`` with one row per key: inner, left or semi.

    A small dimension is broadcast. For a large one, only rows with skewed keys are broadcast and
    the rest are shuffled. Adaptive query execution is not enough: it does not optimize a skewed
    join that is preceded or followed by an aggregation on the same key. The dimension is counted
    first, so materialize it if it is expensive to compute.
    """
    join_keys = list(keys)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), join_keys, how)
    skewed_keys = find_skewed_keys(facts, keys)
    if not skewed_keys:
        return facts.join(dimension.hint("merge"), join_keys, how)
    unskewed_df = facts.filter(~skewed_keys.match).join(
        dimension.hint("merge"), join_keys, how
    )
    skewed_df = facts.filter(skewed_keys.match).join(
        broadcast(dimension.filter(skewed_keys.match)), join_keys, how
    )
    return unskewed_df.unionByName(skewed_df)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    skewed_keys: SkewedKeys,
) -> DataFrame:
    """Add each group's inclusive ``running_total`` of ``amount`` and its ``group_total``.

    ``order_by`` must be unique within a group. Groups that match ``skewed_keys`` on some or all of
    their ``keys`` are range-partitioned. Each range is summed in its own task and then offset by
    the total of the preceding ranges.
    """

    def add_cumulative_sum(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window_spec = _ordered_window(partition_cols, order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return input_df.withColumn("running_total", F.sum(amount).over(window_spec))

    unskewed_df = add_cumulative_sum(
        df.filter(~skewed_keys.match) if skewed_keys else df, *keys
    ).withColumn(
        "group_total",
        F.sum(amount).over(_unbounded_frame(_ordered_window(keys, order_by))),
    )
    if not skewed_keys:
        return unskewed_df

    # Range boundaries are sampled, so materialize the partitions to keep later steps consistent.
    ranges = df.filter(skewed_keys.match).repartitionByRange(
        skewed_keys.tasks_needed, *keys, *order_by
    )
    partitioned_df = materialize(
        ranges.withColumn(_PART, spark_partition_id()), "heavy-groups"
    )
    partition_window = _ordered_window(keys, [_PART])
    partition_offsets = (
        partitioned_df.groupBy(*keys, _PART)
        .agg(F.sum(amount).alias("part_total"))
        .select(
            *keys,
            _PART,
            (F.sum("part_total").over(partition_window) - col("part_total")).alias(
                "carried"
            ),
            F.sum("part_total")
            .over(_unbounded_frame(partition_window))
            .alias("group_total"),
        )
    )
    skewed_df = (
        add_cumulative_sum(partitioned_df, *keys, _PART)
        .join(partition_offsets, [*keys, _PART])
        .withColumn("running_total", col("running_total") + col("carried"))
    )
    return unskewed_df.unionByName(skewed_df.select(unskewed_df.columns))


def _ordered_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _unbounded_frame(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _key_hash(keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys as strings, so 32-bit and 64-bit ids match across tables."""
    return f"xxhash64({', '.join(f'string({quoted(key)})' for key in keys)})"
