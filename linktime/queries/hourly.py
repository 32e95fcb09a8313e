"""Queries for hourly link statistics and the models trained on them."""

from collections.abc import Callable

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from linktime.columns import HOURLY_FEATURES, HOURLY_LABEL, HOURLY_PREDICTION
from linktime.functions.numbers import is_finite
from linktime.learning import explain, features, learners, volume_delay
from linktime.learning.clustering import cluster_profiles
from linktime.learning.features import FEATURES, NORMALIZED_FEATURES
from linktime.operators import hourly
from linktime.operators.evaluation import regression_metrics
from linktime.operators.skew import repartition_if_small
from linktime.operators.split import held_out_rows, training_rows
from linktime.plans import hourly_model, publishing
from linktime.queries import sql
from linktime.sources import hourly_csv
from linktime.sources.scratch import new_folder
from linktime.sources.tables import DataFolder

_FINITE_FEATURES = " AND ".join(f"isfinite({name})" for name in HOURLY_FEATURES)


def _cast_integer_sql(name: str, integer_type: str) -> str:
    digits = rf"regexp_extract({name}, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1)"
    return f"TRY_CAST({digits} AS {integer_type}) AS {name}"


def _cast_double_sql(name: str) -> str:
    pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN"
    return rf"TRY_CAST(regexp_extract({name}, '^\s*({pattern})\s*$', 1) AS DOUBLE) AS {name}"


_TYPED = f"""
    {_cast_integer_sql("link", "BIGINT")}, {_cast_integer_sql("hour", "INT")},
    {_cast_double_sql("length")}, {_cast_double_sql("freespeed")}, {_cast_double_sql("capacity")}, stat,
    {_cast_double_sql("volume")}, {_cast_double_sql("traveltime")}
"""


def write_hourly_csv_file(data: DataFolder) -> str:
    """Write the raw hourly table as gzip CSV input for the jobs and return its path."""
    path = new_folder(data.spark, "hourly-csv")
    return hourly_csv.write_hourly_csv(repartition_if_small(data.hourly_raw), path)


def scan_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly gzip CSV with all columns as strings."""
    return hourly_csv.scan_hourly_csv(
        spark, write_hourly_csv_file(DataFolder(spark, data_dir))
    )


SCAN_HOURLY_CSV_SQL = "SELECT nullif(COLUMNS(*), '') FROM hourly_raw"


def scan_hourly_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed hourly averages from Parquet."""
    return DataFolder(spark, data_dir).hourly_typed


SCAN_HOURLY_PARQUET_SQL = "SELECT * FROM hourly_typed"


def filter_hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw rows to single-hour averages."""
    return hourly.filter_hourly_averages(DataFolder(spark, data_dir).hourly_raw)


FILTER_HOURLY_AVERAGES_SQL = """
    SELECT * FROM hourly_raw WHERE stat = 'AVG' AND hour <> '' AND hour <> '0.0 - 30.0'
"""


def cast_hourly_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric columns of all raw rows; malformed values become null."""
    return hourly.cast_hourly_columns(DataFolder(spark, data_dir).hourly_raw)


CAST_HOURLY_COLUMNS_SQL = f"SELECT {_TYPED}, remark FROM hourly_raw"


def convert_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the hourly CSV to a typed Parquet table of averages and read it back."""
    csv_path = write_hourly_csv_file(DataFolder(spark, data_dir))
    return hourly_model.convert_hourly_csv(
        spark, csv_path, new_folder(spark, "hourly-typed")
    )


CONVERT_HOURLY_CSV_SQL = f"""
    SELECT {_TYPED}, nullif(remark, '') AS remark FROM ({FILTER_HOURLY_AVERAGES_SQL})
"""


def hourly_stats_from_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traversals into the hourly job's input and export it as gzip CSV."""
    data = DataFolder(spark, data_dir)
    path = new_folder(spark, "hourly-csv")
    return publishing.export_hourly_stats(data.traversals, data.link_metadata, path)


HOURLY_STATS_FROM_TRAVERSALS_SQL = f"""
    WITH used AS (
        SELECT link_id AS link, floor(leave_time / 3600)::BIGINT || '.0' AS hour,
               length, free_speed AS freespeed, capacity, travel_time
        FROM {sql.FINITE_TRAVERSALS} JOIN link_metadata USING (link_id)
    )
    SELECT * EXCLUDE (travel_time), 'MIN' AS stat, count(*)::DOUBLE AS volume,
           min(travel_time) AS traveltime
    FROM used GROUP BY ALL
    UNION ALL
    SELECT * EXCLUDE (travel_time), 'AVG', count(*), avg(travel_time) FROM used GROUP BY ALL
    UNION ALL
    SELECT * EXCLUDE (travel_time), 'MAX', count(*), max(travel_time) FROM used GROUP BY ALL
    UNION ALL
    SELECT link, '0.0 - 30.0', length, freespeed, capacity, 'AVG', count(*), avg(travel_time)
    FROM used GROUP BY ALL
"""


def compare_hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly travel times between the raw run and the older, typed run."""
    data = DataFolder(spark, data_dir)
    return hourly.compare_hourly_runs(
        data.hourly_typed, hourly.clean_hourly(data.hourly_raw)
    )


COMPARE_HOURLY_RUNS_SQL = f"""
    SELECT link, hour, old_time, new_time, new_time / nullif(old_time, 0) AS time_ratio
    FROM (
        SELECT link, hour, avg(traveltime) AS old_time FROM hourly_typed
        WHERE isfinite(traveltime) GROUP BY ALL
    ) FULL JOIN (
        SELECT link, hour, avg(traveltime) AS new_time FROM ({CAST_HOURLY_COLUMNS_SQL})
        WHERE stat = 'AVG' AND isfinite(traveltime) GROUP BY ALL
    ) USING (link, hour)
    WHERE link IS NOT NULL AND hour IS NOT NULL
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for each hourly row whose five features are all finite."""
    return _with_array(_hourly_vectors(spark, data_dir), FEATURES)


ASSEMBLE_FEATURES_SQL = f"""
    SELECT link, hour, traveltime, {sql.doubles(HOURLY_FEATURES)} AS features
    FROM hourly_typed WHERE {_FINITE_FEATURES}
"""


def normalize_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each hourly feature vector to unit L2 norm."""
    normalized_df = features.normalize_features(_hourly_vectors(spark, data_dir))
    return _with_array(normalized_df, NORMALIZED_FEATURES)


NORMALIZE_HOURLY_FEATURES_SQL = f"""
    SELECT link, hour, traveltime,
           [coalesce(x / nullif(norm, 0), 0) FOR x IN features] AS normFeatures
    FROM (
        SELECT *, sqrt(list_sum([x * x FOR x IN features])) AS norm FROM ({ASSEMBLE_FEATURES_SQL})
    )
"""


def train_hourly_model_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the hourly linear model on gzip CSV input and return its predictions."""
    csv_path = write_hourly_csv_file(DataFolder(spark, data_dir))
    return hourly_model.run_hourly_job(spark, csv_path, "csv").predictions


def train_hourly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the hourly linear model on typed Parquet input and return its predictions."""
    path = DataFolder(spark, data_dir).path("hourly_typed")
    return hourly_model.run_hourly_job(spark, path, "parquet").predictions


def train_hourly_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the hourly 50-tree GBT model on typed Parquet input and return its predictions."""
    path = DataFolder(spark, data_dir).path("hourly_typed")
    return hourly_model.run_hourly_job(
        spark, path, "parquet", learner="gbt"
    ).predictions


def train_hourly_normalized_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the hourly linear model on L2-normalized features and return its predictions."""
    path = DataFolder(spark, data_dir).path("hourly_typed")
    return hourly_model.run_hourly_job(
        spark, path, "parquet", normalize=True
    ).predictions


def hourly_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and intercept of a least-squares fit on all valid hourly rows."""
    return hourly_model.hourly_linear_coefficients(
        DataFolder(spark, data_dir).hourly_typed
    )


def fit_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the standard GBT model on hourly data and return training and test metrics."""
    return _metrics_by_split(learners.fit_gbt, _hourly_split(spark, data_dir))


def fit_histogram_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the histogram GBT model on hourly data and return training and test metrics."""
    return _metrics_by_split(learners.fit_histogram_gbt, _hourly_split(spark, data_dir))


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression on hourly data and return training and test metrics."""
    return _metrics_by_split(learners.fit_linear, _hourly_split(spark, data_dir))


def fit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a custom GBT pipeline on L2-normalized hourly features and score the test set."""
    split_df = hourly_model.split_hourly_rows(DataFolder(spark, data_dir).hourly_typed)
    stages = [
        features.build_assembler(HOURLY_FEATURES),
        features.build_normalizer(),
        learners.boosted_trees(HOURLY_LABEL).setFeaturesCol(NORMALIZED_FEATURES),
    ]
    _, scored_df = learners.fit_and_score(
        training_rows(split_df), held_out_rows(split_df), stages
    )
    return scored_df.drop("is_test", FEATURES, NORMALIZED_FEATURES)


def gbt_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly feature's share of the standard GBT model's error reduction."""
    return explain.gbt_feature_importance(
        _hourly_booster(spark, data_dir), HOURLY_FEATURES
    )


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly feature's total split gain in the standard GBT model."""
    return explain.gain_importance(_hourly_booster(spark, data_dir), HOURLY_FEATURES)


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly feature's split count in the standard GBT model."""
    return explain.split_importance(_hourly_booster(spark, data_dir), HOURLY_FEATURES)


def calibrate_volume_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volume-delay curve per road class and compare its error with the standard curve's."""
    return volume_delay.calibrate_volume_delay(DataFolder(spark, data_dir).hourly_typed)


def cluster_link_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group links into eight clusters by daily profile."""
    return cluster_profiles(
        hourly.daily_profiles(DataFolder(spark, data_dir).hourly_typed)
    )


def _hourly_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    finite_df = DataFolder(spark, data_dir).hourly_typed.filter(
        is_finite(*HOURLY_FEATURES)
    )
    return features.assemble_features(finite_df, HOURLY_FEATURES)


def _with_array(rows: DataFrame, vector_col: str) -> DataFrame:
    return rows.select(
        "link", "hour", HOURLY_LABEL, vector_to_array(vector_col).alias(vector_col)
    )


def _hourly_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split_df = hourly_model.split_hourly_rows(DataFolder(spark, data_dir).hourly_typed)
    return features.assemble_features(split_df, HOURLY_FEATURES)


def _hourly_booster(spark: SparkSession, data_dir: str) -> learners.Regressor:
    return learners.fit_gbt(training_rows(_hourly_split(spark, data_dir)), HOURLY_LABEL)


def _metrics_by_split(
    fit_fn: Callable[[DataFrame, str], learners.Regressor], rows: DataFrame
) -> DataFrame:
    scored_df = fit_fn(training_rows(rows), HOURLY_LABEL).transform(rows)
    return regression_metrics(
        scored_df, HOURLY_LABEL, HOURLY_PREDICTION, by=["is_test"]
    )
