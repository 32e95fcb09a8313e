"""Schema definitions for the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from linktime import columns
from linktime.columns import DIRECTIONS, LEVELS

METADATA_LAYOUTS = ("trainer", "declared")

# In the declared layout these measures have all six statistics; flow capacity has only its total.
_FULLY_DECLARED_MEASURES = ("Length", "Capacity", "Lanes", "FreeSpeed")


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"missing columns in {table_name}: {', '.join(missing_cols)}"
        )


def metadata_level_columns(direction: str, levels: int, layout: str) -> list[str]:
    """Return the neighbourhood column names for one direction, ordered according to ``layout``."""
    if layout not in METADATA_LAYOUTS:
        raise ValueError(
            f"unknown layout {layout!r}; choose from {', '.join(METADATA_LAYOUTS)}"
        )
    if layout == "trainer":
        return columns.neighbourhood_columns(direction, levels)
    stats_per_level = [
        *(
            (stat, name)
            for name in _FULLY_DECLARED_MEASURES
            for stat in columns.LEVEL_STAT_NAMES
        ),
        ("Total", "FlowCapacity"),
    ]
    return [
        columns.level_column(level, statistic, measure, direction)
        for level in columns.level_numbers(levels)
        for statistic, measure in stats_per_level
    ]


def metadata_schema(levels: int = LEVELS, layout: str = "trainer") -> StructType:
    """Return the link metadata schema.

    At five levels, the ``declared`` layout has 262 columns and ``trainer`` has 312.
    """
    level_cols = [
        name for d in DIRECTIONS for name in metadata_level_columns(d, levels, layout)
    ]
    return _schema(
        (["link_id"], LongType()),
        (columns.LINK_ATTRIBUTE_COLUMNS, DoubleType()),
        (columns.NODE_DEGREE_COLUMNS, IntegerType()),
        (level_cols, DoubleType()),
    )


def traversal_schema(levels: int = LEVELS) -> StructType:
    """Return the schema for one vehicle traversing one link (``6 + 12 * levels`` columns)."""
    level_cols = [
        name for d in DIRECTIONS for name in columns.vehicle_columns(d, levels)
    ]
    return _schema(
        (["link_id"], LongType()),
        (["vehicle_id"], StringType()),
        (
            [
                "travel_time",
                "enter_time",
                "leave_time",
                "vehicles_on_road",
                *level_cols,
            ],
            DoubleType(),
        ),
    )


def prediction_log_schema() -> StructType:
    """Return the schema for logged model predictions by link and window."""
    return _schema(
        (columns.WINDOW_KEY, LongType()),
        (["model_name"], StringType()),
        ([columns.LABEL, columns.PREDICTION], DoubleType()),
        (["scored_at"], TimestampType()),
    )


def _schema(*groups: tuple[Iterable[str], DataType]) -> StructType:
    return StructType(
        [StructField(name, dtype) for names, dtype in groups for name in names]
    )
