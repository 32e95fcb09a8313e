"""Build samples: the valid rows of the training table, each with a single feature array.

A sample combines a window's label and ``traffic`` statistics array with its link's ``attributes``
array. The attributes make up five sixths of the features and are constant across a link's windows,
so the two sides are stored and shuffled separately and joined only when needed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, concat, count_if, lit

from linktime.columns import (
    ALL_FEATURES,
    LABEL,
    WINDOW_KEY,
    FeatureSet,
    traffic_columns,
)
from linktime.functions.numbers import double_array, is_finite
from linktime.operators.metadata import attributes_and_ratios, filled_array
from linktime.operators.skew import fits_broadcast, apply_join_hint
from linktime.schemas import require_columns
from linktime.sources.scratch import materialize


@dataclass(frozen=True)
class PackedLinks:
    """Each link's imputed ``attributes`` array and a ``usable`` flag (no infinite values)."""

    rows: DataFrame
    small_enough_to_broadcast: bool

    @classmethod
    def of(cls, metadata: DataFrame, features: FeatureSet = ALL_FEATURES) -> Self:
        """Add flow-capacity ratios, fill null and NaN with 0, and materialize the packed rows."""
        min_value = array_min("attributes")
        max_value = array_max("attributes")
        packed_df = materialize(
            attributes_and_ratios(metadata, features.levels)
            .select(
                col("link_id").cast("bigint"),
                filled_array(features.attributes).alias("attributes"),
            )
            .withColumn("usable", (min_value > -math.inf) & (max_value < math.inf)),
            "attributes",
        )
        return cls(packed_df, fits_broadcast(packed_df, len(features.attributes)))

    @property
    def usable(self) -> DataFrame:
        """``link_id`` and ``attributes`` of the usable links."""
        return self.rows.filter("usable").drop("usable")

    def assemble(self, windows: DataFrame) -> DataFrame:
        """Join ``finite_windows`` to usable links and concatenate both arrays into ``features``."""
        joined_df = windows.join(
            apply_join_hint(self.usable, self.small_enough_to_broadcast), "link_id"
        )
        array_cols = ("traffic", "attributes")
        return joined_df.withColumn("features", concat(*array_cols)).drop(*array_cols)

    def assemble_in_order(self, windows: DataFrame, num_partitions: int) -> DataFrame:
        """Assemble samples, hash-partitioned and sorted by link and window for either join strategy.

        A broadcast join preserves partitioning, so it only needs the narrow window rows shuffled.
        """
        if self.small_enough_to_broadcast:
            partitioned_df = self.assemble(
                windows.repartition(num_partitions, *WINDOW_KEY)
            )
        else:
            partitioned_df = self.assemble(windows).repartition(
                num_partitions, *WINDOW_KEY
            )
        return partitioned_df.sortWithinPartitions(*WINDOW_KEY)

    def count_samples(self, windows: DataFrame) -> int:
        """Count the samples that the windows produce, pre-aggregating by link."""
        return self.count_parts(windows, [lit(True)])[0]

    def count_parts(
        self, windows: DataFrame, conditions: Sequence[Column]
    ) -> list[int]:
        """Count the samples matching each condition in a single pass."""
        counts = {
            f"part_{i}": count_if(condition) for i, condition in enumerate(conditions)
        }
        link_counts = windows.groupBy("link_id").agg(
            *(expr.alias(name) for name, expr in counts.items())
        )
        usable_counts = link_counts.join(self.usable, "link_id", "left_semi")
        return [count or 0 for count in usable_counts.agg(*map(F.sum, counts)).first()]


def finite_windows(
    stats: DataFrame,
    features: FeatureSet = ALL_FEATURES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep windows whose label and statistics are finite, packing the statistics as ``traffic``."""
    require_columns(stats, [*WINDOW_KEY, LABEL, *features.traffic], "window statistics")
    traffic = double_array(features.traffic).alias("traffic")
    return stats.filter(_has_finite_stats(features)).select(
        *WINDOW_KEY, LABEL, *extra_cols, traffic
    )


def sample_counts(
    stats: DataFrame, links: PackedLinks, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Return the training table's ``joined_rows``, ``samples`` and ``dropped_rows`` as one row."""
    sample_count = count_if(col("usable") & _has_finite_stats(features))
    return stats.join(links.rows.select("link_id", "usable"), "link_id").agg(
        F.count("*").alias("joined_rows"),
        sample_count.alias("samples"),
        (F.count("*") - sample_count).alias("dropped_rows"),
    )


def _has_finite_stats(features: FeatureSet) -> Column:
    """Check that the label and sums are finite, which implies the other four statistics are too."""
    return is_finite(
        LABEL, *(f"sum_{name}" for name in traffic_columns(features.levels))
    )
