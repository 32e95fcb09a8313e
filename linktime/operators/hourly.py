"""Clean, compute and compare hourly link statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    try_divide,
)

from linktime.columns import HOURLY_FEATURES, HOURLY_LABEL, LABEL
from linktime.functions.clock import HOURS_PER_RUN, hour_index
from linktime.functions.numbers import is_finite, is_positive
from linktime.functions.text import parse_double, parse_integer
from linktime.operators.traversals import filter_finite_times

# CSV markers: the `stat` value of average rows and the `hour` value of a link's daily summary row.
AVERAGE = "AVG"
WHOLE_DAY = "0.0 - 30.0"

_MEASUREMENTS = ("length", "freespeed", "capacity", "volume", HOURLY_LABEL)


def filter_hourly_averages(raw_df: DataFrame) -> DataFrame:
    """Keep single-hour average rows. Matching is case- and whitespace-sensitive and drops nulls."""
    return raw_df.filter((col("stat") == AVERAGE) & ~col("hour").isin("", WHOLE_DAY))


def cast_hourly_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the numeric columns. Malformed values become null and their rows are kept."""
    key_casts = {"link": parse_integer("link"), "hour": parse_integer("hour", "int")}
    return raw_df.withColumns(
        key_casts | {name: parse_double(name) for name in _MEASUREMENTS}
    )


def clean_hourly(raw_df: DataFrame) -> DataFrame:
    """Filter raw CSV rows to hourly averages and cast their numeric columns."""
    return cast_hourly_columns(filter_hourly_averages(raw_df))


def select_trainable_rows(hourly: DataFrame) -> DataFrame:
    """Select the link, features and label from typed rows whose features and label are finite."""
    valid_df = hourly.filter(is_finite(*HOURLY_FEATURES, HOURLY_LABEL))
    return valid_df.select("link", *HOURLY_FEATURES, HOURLY_LABEL)


def hourly_stats_from_traversals(
    traversals: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Build the hourly CSV rows: MIN, AVG and MAX per link and hour, plus a daily AVG per link."""
    hour = col("hour")
    hourly_stats = (
        filter_finite_times(traversals)
        .groupBy("link_id", hour_index("leave_time").alias("hour"))
        .agg(
            count("*").alias("volume"),
            F.sum(LABEL).alias("total"),
            F.min(LABEL).alias("MIN"),
            F.max(LABEL).alias("MAX"),
        )
    )
    rollup = hourly_stats.groupingSets(
        [["link_id", "hour"], ["link_id"]], "link_id", "hour"
    ).agg(
        F.sum("volume").cast("double").alias("volume"),
        F.min("MIN").alias("MIN"),
        (F.sum("total") / F.sum("volume")).alias(AVERAGE),
        F.max("MAX").alias("MAX"),
    )
    links = metadata.select(
        "link_id", "length", col("free_speed").alias("freespeed"), "capacity"
    )
    return (
        rollup.join(links, "link_id")
        .unpivot(
            [*links.columns, "hour", "volume"],
            ["MIN", AVERAGE, "MAX"],
            "stat",
            HOURLY_LABEL,
        )
        .filter(hour.isNotNull() | (col("stat") == AVERAGE))
        .select(
            col("link_id").alias("link"),
            coalesce(concat(hour.cast("string"), lit(".0")), lit(WHOLE_DAY)).alias(
                "hour"
            ),
            "length",
            "freespeed",
            "capacity",
            "stat",
            "volume",
            HOURLY_LABEL,
        )
    )


def compare_hourly_runs(old_run: DataFrame, new_run: DataFrame) -> DataFrame:
    """Return two typed runs' mean travel times per link and hour, with the new-to-old ratio."""

    def select_travel_times(run: DataFrame, alias: str) -> DataFrame:
        valid_df = run.dropna(subset=["link", "hour"]).filter(is_finite(HOURLY_LABEL))
        return valid_df.select("link", "hour", col(HOURLY_LABEL).alias(alias))

    return (
        select_travel_times(old_run, "old_time")
        .unionByName(select_travel_times(new_run, "new_time"), allowMissingColumns=True)
        .groupBy("link", "hour")
        .agg(avg("old_time").alias("old_time"), avg("new_time").alias("new_time"))
        .withColumn("time_ratio", try_divide("new_time", "old_time"))
    )


def daily_profiles(hourly: DataFrame, hours: int = HOURS_PER_RUN) -> DataFrame:
    """Build each link's hourly ``profile`` of travel time / free-flow time; empty hours get 1."""
    slowdown = try_divide(HOURLY_LABEL, try_divide("length", "freespeed"))
    is_valid = (
        col("link").isNotNull()
        & col("hour").between(0, hours - 1)
        & is_positive(HOURLY_LABEL, "length", "freespeed")
    )
    means = (
        f"coalesce(avg(slowdown) FILTER (WHERE hour = {hour}), 1D)"
        for hour in range(hours)
    )
    return (
        hourly.filter(is_valid)
        .withColumn("slowdown", slowdown)
        .groupBy("link")
        .agg(expr(f"array({', '.join(means)})").alias("profile"))
    )
