"""Column names of the traffic tables, and the order of a model's features.

A *level* is the number of hops from a link: downstream for ``OutLinks``, upstream for ``InLinks``.
Columns that describe a level are named ``L{level}_{statistic}{measure}_{direction}``.
"""

from dataclasses import dataclass
from itertools import product

LEVELS = 5
WINDOW_KEY = ("link_id", "window_start")
LABEL = "travel_time"
PREDICTION = "Predictedtravel_time"

# Column names and name components of the input tables, each in schema order.
DIRECTIONS = ("OutLinks", "InLinks")
LEVEL_STAT_NAMES = ("Total", "Min", "Max", "Median", "Avg", "Std")
LINK_MEASURES = ("Length", "Capacity", "FlowCapacity", "Lanes", "FreeSpeed")
LINK_ATTRIBUTE_COLUMNS = ("length", "capacity", "flow_capacity", "lanes", "free_speed")
NODE_DEGREE_COLUMNS = (
    "FromNode_InLinksSize",
    "FromNode_OutLinksSize",
    "FromNode_TotalLinksSize",
    "ToNode_InLinksSize",
    "ToNode_OutLinksSize",
    "ToNode_TotalLinksSize",
)

# Column prefixes of the per-window aggregates. ``avg`` and ``mean`` are aliases for the same value.
WINDOW_STAT_NAMES = ("min", "max", "avg", "mean", "sum")

# Feature, label and prediction columns of the hourly model.
HOURLY_FEATURES = ("hour", "length", "freespeed", "capacity", "volume")
HOURLY_LABEL = "traveltime"
HOURLY_PREDICTION = "Predictedtraveltime"


def prediction_column(label: str) -> str:
    """Return the prediction column name for ``label``."""
    return f"Predicted{label}"


def level_numbers(levels: int) -> range:
    """Return the level numbers from 1 to ``levels``, inclusive."""
    if levels < 0:
        raise ValueError(f"the number of levels cannot be negative: {levels}")
    return range(1, levels + 1)


def level_column(level: int, statistic: str, measure: str, direction: str) -> str:
    """Return the column name for a statistic of a measure over the links at one level."""
    return f"L{level}_{statistic}{measure}_{direction}"


def vehicle_columns(direction: str, levels: int = LEVELS) -> list[str]:
    """Return the traversal columns of vehicle statistics on neighbouring links in one direction."""
    return [
        level_column(level, statistic, "Veh", direction)
        for level, statistic in product(level_numbers(levels), LEVEL_STAT_NAMES)
    ]


def vehicle_total_columns(levels: int = LEVELS) -> list[str]:
    """Return the per-level vehicle count columns, downstream and then upstream."""
    return [
        level_column(level, "Total", "Veh", direction)
        for direction, level in product(DIRECTIONS, level_numbers(levels))
    ]


def traffic_columns(levels: int = LEVELS) -> list[str]:
    """Return the traversal columns that are aggregated per window."""
    return ["vehicles_on_road", *vehicle_total_columns(levels)]


def window_stat_columns(levels: int = LEVELS) -> list[str]:
    """Return the five aggregate column names for every traffic column."""
    return [
        f"{stat}_{name}"
        for name, stat in product(traffic_columns(levels), WINDOW_STAT_NAMES)
    ]


def neighbourhood_columns(direction: str, levels: int = LEVELS) -> list[str]:
    """Return one direction's neighbouring-link columns, ordered by measure, level and statistic."""
    return [
        level_column(level, statistic, measure, direction)
        for measure, level, statistic in product(
            LINK_MEASURES, level_numbers(levels), LEVEL_STAT_NAMES
        )
    ]


def attribute_columns(levels: int = LEVELS) -> list[str]:
    """Return all attribute columns of the link metadata."""
    neighbour_cols = [
        name
        for direction in DIRECTIONS
        for name in neighbourhood_columns(direction, levels)
    ]
    return [*LINK_ATTRIBUTE_COLUMNS, *NODE_DEGREE_COLUMNS, *neighbour_cols]


def ratio_columns(levels: int = LEVELS) -> list[str]:
    """Return the downstream-to-upstream flow capacity ratio column for each level."""
    return [f"L{level}_flow_capacity_out_in_ratio" for level in level_numbers(levels)]


@dataclass(frozen=True)
class FeatureSet:
    """The inputs of a window model: ``16 + 70 * levels`` features, and optionally the ratios."""

    levels: int = LEVELS
    with_ratios: bool = False

    @property
    def traffic(self) -> list[str]:
        """The features that vary by window."""
        return window_stat_columns(self.levels)

    @property
    def attributes(self) -> list[str]:
        """The static features of a link."""
        ratios = ratio_columns(self.levels) if self.with_ratios else []
        return attribute_columns(self.levels) + ratios

    @property
    def names(self) -> list[str]:
        """All feature names, in the order of the feature vector."""
        return self.traffic + self.attributes


ALL_FEATURES = FeatureSet()
