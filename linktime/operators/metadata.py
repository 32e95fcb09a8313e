"""Prepare and audit link attributes."""

from collections.abc import Collection, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform, try_divide, when
from pyspark.sql.types import NumericType

from linktime import columns
from linktime.columns import DIRECTIONS, LEVEL_STAT_NAMES, LEVELS, LINK_MEASURES
from linktime.functions.numbers import (
    double_array,
    is_positive,
    quoted,
    zero_if_missing,
)
from linktime.schemas import require_columns

# How far a median or mean may fall outside [min, max] before it is flagged as inconsistent.
AUDIT_TOLERANCE = 1e-6


def flow_capacity_ratios(metadata: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add each level's downstream / upstream flow capacity ratio; null if the divisor is 0 or null.

    A ratio below 1 means inflow capacity exceeds outflow capacity.
    """

    def build_ratio(level: int) -> Column:
        totals = (
            columns.level_column(level, "Total", "FlowCapacity", d) for d in DIRECTIONS
        )
        return try_divide(*totals)

    names = columns.ratio_columns(levels)
    return metadata.withColumns(
        {name: build_ratio(level) for level, name in enumerate(names, 1)}
    )


def attributes_and_ratios(metadata: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Select the required training columns and add the ratios. Raise if a column is missing."""
    required_cols = ["link_id", *columns.attribute_columns(levels)]
    require_columns(metadata, required_cols, "link metadata")
    return flow_capacity_ratios(metadata.selectExpr(*required_cols), levels)


def fill_numeric_nulls(
    df: DataFrame, value: float = 0.0, exclude: Collection[str] = ()
) -> DataFrame:
    """Replace null and NaN in numeric columns. Infinities and non-numeric columns are unchanged."""
    numeric_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]
    return df.na.fill(value, numeric_cols)


def filled_array(col_names: Sequence[str]) -> Column:
    """Pack the columns into an array of doubles, replacing null and NaN with 0."""
    return transform(double_array(col_names), zero_if_missing)


def free_flow_times(metadata: DataFrame) -> DataFrame:
    """Return ``length`` and ``free_flow_time`` for links with a positive length and free speed."""
    return metadata.filter(is_positive("length", "free_speed")).select(
        "link_id", "length", try_divide("length", "free_speed").alias("free_flow_time")
    )


def audit_neighbourhood_stats(metadata: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Return one row per link, direction, level and measure whose six statistics fail validation.

    The ``finding`` is ``empty`` for a level without links, ``missing`` if any statistic is null or
    NaN, and ``inconsistent`` if the statistics contradict each other.
    """

    def build_struct(direction: str, level: int, measure: str) -> str:
        fields = ", ".join(
            f"nanvl(double({columns.level_column(level, stat, measure, direction)}), NULL) {stat}"
            for stat in LEVEL_STAT_NAMES
        )
        return f"struct('{direction}' direction, {level} level, '{measure}' measure, {fields})"

    def is_out_of_range(name: str) -> Column:
        below_min = col("Min") - col(name)
        above_max = col(name) - col("Max")
        return (zero_if_missing(below_min) > AUDIT_TOLERANCE) | (
            zero_if_missing(above_max) > AUDIT_TOLERANCE
        )

    structs = [
        build_struct(*key)
        for key in product(DIRECTIONS, columns.level_numbers(levels), LINK_MEASURES)
    ]
    distribution_stats = LEVEL_STAT_NAMES[1:]
    null_count = sum(col(name).isNull().cast("int") for name in LEVEL_STAT_NAMES)
    finding = (
        when((col("Total") == 0) & (null_count == len(distribution_stats)), "empty")
        .when(null_count > 0, "missing")
        .when(
            (col("Std") < 0) | is_out_of_range("Median") | is_out_of_range("Avg"),
            "inconsistent",
        )
    )
    return (
        metadata.selectExpr("link_id", f"inline(array({', '.join(structs)}))")
        .select("link_id", "direction", "level", "measure", finding.alias("finding"))
        .filter(col("finding").isNotNull())
    )
