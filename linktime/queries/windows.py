"""Queries for window statistics and the training table built from them."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from linktime import columns
from linktime.columns import ALL_FEATURES, LABEL, WINDOW_KEY
from linktime.functions.clock import WINDOW_SECONDS
from linktime.learning import features, selection
from linktime.learning.features import FEATURES, NORMALIZED_FEATURES
from linktime.operators import profiling, samples, split, training, windows
from linktime.plans import data as preparation
from linktime.plans.data import TrainingData
from linktime.plans.runs import RunFolder
from linktime.queries import inputs, sql
from linktime.sources import window_store
from linktime.sources.scratch import new_folder
from linktime.sources.tables import DataFolder

_TRAINING_TABLE = f"{sql.window_stats()} JOIN {sql.FILLED_METADATA} USING (link_id)"


def training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Build training data from ``data_dir`` with the default window duration and features."""
    data = DataFolder(spark, data_dir)
    return TrainingData.from_traversals(data.traversals, data.link_metadata)


def window_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean travel time per link and window."""
    return windows.window_travel_time(DataFolder(spark, data_dir).traversals)


WINDOW_TRAVEL_TIME_SQL = f"""
    SELECT link_id, window_start, traversal_count, travel_time FROM {sql.window_stats()}
"""


def window_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean travel time and the 55 traffic statistics per link and window."""
    return windows.window_feature_stats(DataFolder(spark, data_dir).traversals)


WINDOW_FEATURE_STATS_SQL = f"SELECT * FROM {sql.window_stats()}"


def export_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job's window statistics export and read back the output."""
    path = DataFolder(spark, data_dir).path("traversals")
    return preparation.export_window_stats(
        spark, path, WINDOW_SECONDS, new_folder(spark, "export")
    )


EXPORT_WINDOW_STATS_SQL = (
    f"SELECT * EXCLUDE (traversal_count) FROM {sql.window_stats()}"
)


def write_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write statistics for one-hour windows and read back the output."""
    stats_df = windows.window_feature_stats(
        DataFolder(spark, data_dir).traversals, "1 hour"
    )
    return window_store.write_window_stats(
        stats_df, new_folder(spark, "export"), "1 hour"
    )


WRITE_WINDOW_STATS_SQL = (
    f"SELECT * EXCLUDE (traversal_count) FROM {sql.window_stats(3600)}"
)


def single_link_window_stats(
    spark: SparkSession, data_dir: str, link_id: int | None = None
) -> DataFrame:
    """Compute window statistics for one link, defaulting to the busiest."""
    traversals_df = inputs.filter_link(spark, data_dir, link_id)
    return windows.window_feature_stats(traversals_df).drop("window_end")


SINGLE_LINK_WINDOW_STATS_SQL = f"""
    SELECT * EXCLUDE (window_end) FROM {sql.window_stats()} WHERE link_id = {sql.BUSIEST_LINK}
"""


def window_stats_many_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write statistics for four window durations, one directory each, and read them back."""
    stats_df = windows.window_stats_by_duration(DataFolder(spark, data_dir).traversals)
    output_dir = new_folder(spark, "stats-by-duration")
    return window_store.write_stats_by_duration(stats_df, output_dir).drop("window_end")


WINDOW_STATS_MANY_DURATIONS_SQL = " UNION ALL ".join(
    f"SELECT {seconds} AS duration, * EXCLUDE (window_end) FROM {sql.window_stats(seconds)}"
    for seconds in (100, 300, 900, 3600)
)


def join_link_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with one named column per statistic, attribute and ratio."""
    data = DataFolder(spark, data_dir)
    stats_df = windows.window_feature_stats(data.traversals)
    return training.training_table(stats_df, data.link_metadata)


JOIN_LINK_METADATA_SQL = f"SELECT * FROM {_TRAINING_TABLE}"


def build_training_table(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Build the training table with traffic statistics and link attributes as array columns."""
    data = DataFolder(spark, data_dir)
    paths = data.path("link_metadata"), data.path("traversals")
    return preparation.build_training_table(spark, *paths, reports=reports)


BUILD_TRAINING_TABLE_SQL = f"""
    SELECT link_id, window_start, window_end, travel_time,
           {sql.doubles(ALL_FEATURES.traffic)} AS traffic_stats,
           {sql.doubles(ALL_FEATURES.attributes)} AS attributes,
           {", ".join(columns.ratio_columns())}
    FROM {_TRAINING_TABLE}
"""


def training_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the training table."""
    data = DataFolder(spark, data_dir)
    labels_df = windows.window_travel_time(data.traversals)
    return training.training_row_count(labels_df, data.link_metadata)


TRAINING_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM {_TRAINING_TABLE}"


def training_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training rows that are unusable due to nulls, listing their missing inputs."""
    data = DataFolder(spark, data_dir)
    stats_df = windows.window_feature_stats(data.traversals)
    return training.missing_inputs(stats_df, data.link_metadata)


TRAINING_ROWS_WITH_NULLS_SQL = """
    SELECT link_id, {} AS window_start, count(*) AS traversal_count,
           concat_ws(',', {}) AS missing_inputs
    FROM traversals SEMI JOIN link_metadata USING (link_id)
    WHERE isfinite(leave_time) GROUP BY 1, 2 HAVING missing_inputs <> ''
""".format(
    sql.window_start(),
    ", ".join(
        f"CASE WHEN count({name}) = 0 THEN '{name}' END"
        for name in (LABEL, *columns.traffic_columns())
    ),
)


def assemble_feature_vectors(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Return each sample's label and 366 named features. Report dropped rows in ``row_counts``."""
    data = training_data(spark, data_dir)
    RunFolder(spark, "feature-vectors", reports).write_report("row_counts", data.counts)
    return data.samples.withMetadata(FEATURES, {"names": data.features.names})


ASSEMBLE_FEATURE_VECTORS_SQL = f"""
    SELECT * FROM (
        SELECT link_id, window_start, travel_time, {sql.doubles(ALL_FEATURES.names)} AS features
        FROM {_TRAINING_TABLE}
    ) WHERE isfinite(travel_time) AND len([x FOR x IN features IF isfinite(x)]) = 366
"""


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize each window's traffic statistics to remove the effect of overall volume."""
    stats_df = windows.window_feature_stats(DataFolder(spark, data_dir).traversals)
    features_df = samples.finite_windows(stats_df).withColumnRenamed(
        "traffic", FEATURES
    )
    normalized_col = vector_to_array(NORMALIZED_FEATURES).alias(NORMALIZED_FEATURES)
    return features.normalize_features(features_df).select(
        *WINDOW_KEY, LABEL, normalized_col
    )


NORMALIZE_FEATURES_SQL = f"""
    SELECT link_id, window_start, travel_time,
           [coalesce(x / nullif(norm, 0), 0) FOR x IN traffic] AS normFeatures
    FROM (
        SELECT *, sqrt(list_sum([x * x FOR x IN traffic])) AS norm
        FROM (SELECT *, {sql.doubles(ALL_FEATURES.traffic)} AS traffic FROM {sql.window_stats()})
    ) WHERE isfinite(travel_time) AND len([x FOR x IN traffic IF isfinite(x)]) = 55
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to an 80/20 train/test split that is deterministic across clusters."""
    data = DataFolder(spark, data_dir)
    keys_df = windows.window_travel_time(data.traversals).select(*WINDOW_KEY)
    return split.train_test_split(
        keys_df.join(data.link_metadata, "link_id", "left_semi")
    )


def feature_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and correlation with travel time for all 366 features."""
    data = training_data(spark, data_dir)
    return profiling.feature_label_profile(data.windows, data.links)


FEATURE_LABEL_PROFILE_SQL = f"""
    SELECT feature, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
           CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 0 END AS std_value,
           {sql.correlation("x", "travel_time")} AS correlation
    FROM (
        SELECT travel_time, unnest({ALL_FEATURES.names}) AS feature, unnest(features) AS x
        FROM ({ASSEMBLE_FEATURE_VECTORS_SQL})
    ) GROUP BY feature
"""


def prune_redundant_features(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Flag constant and near-duplicate features. Report the rest in ``kept_features``."""
    data = training_data(spark, data_dir)
    pruning_df = selection.prune_redundant_features(data.samples, data.features.names)
    run_folder = RunFolder(spark, "feature-pruning", reports)
    run_folder.write_report("kept_features", selection.kept_features(pruning_df))
    return pruning_df
