"""Profile features and their correlation with travel time before fitting a model."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    inline,
    lead,
    posexplode,
    sqrt,
    struct,
    try_divide,
    try_subtract,
    when,
)

from linktime.columns import ALL_FEATURES, LABEL, LEVELS, FeatureSet, traffic_columns
from linktime.functions.clock import WINDOW_SECONDS, Duration, window_index
from linktime.functions.moments import correlation, variance, varies
from linktime.functions.numbers import is_finite
from linktime.functions.text import name_array
from linktime.operators.congestion import slowdown
from linktime.operators.metadata import free_flow_times
from linktime.operators.samples import PackedLinks
from linktime.operators.traversals import filter_finite_times
from linktime.sources.scratch import materialize
from linktime.sources.tables import create_local_dataframe

MAX_LEAD_WINDOWS = 6


def feature_label_profile(
    windows: DataFrame, packed_links: PackedLinks, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Compute each feature's range, mean, standard deviation and correlation with the label.

    Samples are weighted equally. Attributes are constant per link, so each is read once per link
    and weighted by its sample count. ``windows`` is ``finite_windows`` of a materialized table.
    """
    links = packed_links.usable
    samples = windows.join(links.select("link_id"), "link_id", "left_semi")
    profile = _profile_traffic(samples).unionByName(
        _profile_attributes(samples, links).withColumn(
            "pos", col("pos") + len(features.traffic)
        )
    )
    feature_names = name_array(features.names)
    return profile.select(feature_names[col("pos")].alias("feature"), "*").drop("pos")


def _profile_traffic(samples: DataFrame) -> DataFrame:
    return (
        samples.select(LABEL, posexplode("traffic").alias("pos", "value"))
        .groupBy("pos")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            sqrt(variance("value")).alias("std_value"),
            correlation("value", LABEL).alias("correlation"),
        )
    )


def _profile_attributes(samples: DataFrame, links: DataFrame) -> DataFrame:
    label_mean, label_std = samples.agg(avg(LABEL), sqrt(variance(LABEL))).first()
    weights = samples.groupBy("link_id").agg(
        count("*").alias("weight"),
        F.sum(col(LABEL) - label_mean).alias("label_offsets"),
    )
    values = links.join(weights.hint("shuffle_hash"), "link_id").select(
        "weight", "label_offsets", posexplode("attributes").alias("pos", "value")
    )
    weight = col("weight")
    total_weight = F.sum("weight")
    means = values.groupBy("pos").agg(
        (F.sum(weight * col("value")) / total_weight).alias("mean")
    )
    deviation = col("value") - col("mean")
    std = when(
        varies("value"), sqrt(F.sum(weight * deviation * deviation) / total_weight)
    ).otherwise(0.0)
    covariance = F.sum(deviation * col("label_offsets")) / total_weight
    # Safe to broadcast: there is one mean per attribute, regardless of network size.
    return (
        values.join(broadcast(means), "pos")
        .groupBy("pos")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max("mean").alias("mean_value"),
            std.alias("std_value"),
            try_divide(covariance, std * label_std).alias("correlation"),
        )
    )


def traffic_lead_correlation(
    traversals: DataFrame,
    metadata: DataFrame,
    duration: Duration = WINDOW_SECONDS,
    levels: int = LEVELS,
    max_lead: int = MAX_LEAD_WINDOWS,
) -> DataFrame:
    """Correlate each traffic column with the link's slowdown 0 to ``max_lead`` windows later.

    The result has one row per column and lead, including combinations with no pairs.
    """
    traffic_cols = traffic_columns(levels)
    means = [avg(when(is_finite(name), col(name))).alias(name) for name in traffic_cols]
    windows = (
        filter_finite_times(traversals)
        .groupBy("link_id", window_index("leave_time", duration).alias("window"))
        .agg(avg(LABEL).alias(LABEL), *means)
    )
    # Self-join so that each window in a pair counts once per metadata row for its link.
    free_flow = free_flow_times(metadata)
    links = free_flow.join(free_flow.select("link_id").hint("shuffle_hash"), "link_id")
    correlations = materialize(
        _with_lead_travel_times(windows, max_lead)
        .join(links.hint("shuffle_hash"), "link_id")
        .select("lead_windows", slowdown(), *traffic_cols)
        .unpivot(
            ["lead_windows", "slowdown"], traffic_cols, "traffic_column", "traffic"
        )
        .filter(col("traffic").isNotNull())
        .groupBy("traffic_column", "lead_windows")
        .agg(
            count("*").alias("pair_count"),
            correlation("traffic", "slowdown").alias("correlation"),
        ),
        "lead-correlations",
    )
    all_combinations = create_local_dataframe(
        traversals.sparkSession,
        product(traffic_cols, range(max_lead + 1)),
        "traffic_column string, lead_windows int",
    )
    return all_combinations.join(
        correlations, ["traffic_column", "lead_windows"], "left"
    ).na.fill(0, "pair_count")


def _with_lead_travel_times(windows: DataFrame, max_lead: int) -> DataFrame:
    """Pair each window's traffic with its link's travel time 0 to ``max_lead`` windows later.

    The later windows are within the link's next ``max_lead`` rows, so one shuffle by link is enough.
    The input is already aggregated to one row per link and window, regardless of traffic volume.
    """
    window_spec = Window.partitionBy("link_id").orderBy("window")
    leads = [
        struct(
            try_subtract(lead("window", offset).over(window_spec), "window").alias(
                "lead_windows"
            ),
            lead(LABEL, offset).over(window_spec).alias(LABEL),
        )
        for offset in range(max_lead + 1)
    ]
    return (
        windows.withColumn("ahead", array(*leads))
        .select(*windows.drop(LABEL).columns, inline("ahead"))
        .filter(col("lead_windows") <= max_lead)
        .withColumn("lead_windows", col("lead_windows").cast("int"))
    )
