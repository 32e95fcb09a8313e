"""Build the training table by joining window statistics to link attributes.

The join runs after aggregation, when each link has at most one row per window. The attributes are
broadcast if their size, estimated from a row count, allows it, and shuffled otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, when

from linktime import columns
from linktime.columns import LABEL, LEVELS, WINDOW_KEY
from linktime.functions.numbers import double_array, zero_if_missing
from linktime.operators.metadata import (
    attributes_and_ratios,
    fill_numeric_nulls,
    filled_array,
)
from linktime.operators.skew import fits_broadcast, apply_join_hint


def join_link_metadata(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join on ``link_id``, dropping windows whose link has no metadata."""
    can_broadcast = fits_broadcast(metadata, len(metadata.columns))
    return stats.join(apply_join_hint(metadata, can_broadcast), "link_id")


def training_table(
    stats: DataFrame, metadata: DataFrame, levels: int = LEVELS
) -> DataFrame:
    """Return window statistics with one column per link attribute and flow-capacity ratio.

    Null and NaN become 0 in attributes and ratios. The statistics are never filled.
    """
    attributes = attributes_and_ratios(metadata, levels)
    return join_link_metadata(
        stats, fill_numeric_nulls(attributes, exclude=["link_id"])
    )


def packed_training_table(
    stats: DataFrame, metadata: DataFrame, levels: int = LEVELS
) -> DataFrame:
    """Build ``training_table`` with columns packed into ``traffic_stats`` and ``attributes``."""
    attribute_cols = columns.attribute_columns(levels)
    ratio_cols = columns.ratio_columns(levels)
    links = attributes_and_ratios(metadata, levels).select(
        "link_id",
        filled_array(attribute_cols).alias("attributes"),
        *(zero_if_missing(col(name)).alias(name) for name in ratio_cols),
    )
    traffic = double_array(columns.window_stat_columns(levels)).alias("traffic_stats")
    packed_df = stats.select(*WINDOW_KEY, "window_end", LABEL, traffic)
    return packed_df.join(
        apply_join_hint(links, fits_broadcast(links, len(attribute_cols + ratio_cols))),
        "link_id",
    )


def training_row_count(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the training table's ``row_count`` using only the join keys."""
    joined_df = stats.select("link_id").join(metadata.select("link_id"), "link_id")
    return joined_df.agg(count("*").alias("row_count"))


def missing_inputs(
    stats: DataFrame, metadata: DataFrame, levels: int = LEVELS
) -> DataFrame:
    """Return training rows with nulls, listing the inputs that were null for the entire window."""
    stat_by_input = {LABEL: LABEL} | {
        name: f"sum_{name}" for name in columns.traffic_columns(levels)
    }
    null_inputs = [
        when(col(stat).isNull(), name) for name, stat in stat_by_input.items()
    ]
    return (
        stats.withColumn("missing_inputs", concat_ws(",", *null_inputs))
        .filter(col("missing_inputs") != "")
        .join(metadata.select("link_id"), "link_id", "left_semi")
        .select(*WINDOW_KEY, "traversal_count", "missing_inputs")
    )
