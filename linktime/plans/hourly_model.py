"""Job that trains a travel-time model using only hourly link statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from linktime.columns import HOURLY_FEATURES, HOURLY_LABEL, HOURLY_PREDICTION
from linktime.functions.numbers import is_finite
from linktime.learning import explain
from linktime.learning.features import (
    NORMALIZED_FEATURES,
    assemble_features,
    build_assembler,
    build_normalizer,
)
from linktime.learning.learners import fit_and_score, fit_linear, build_learner
from linktime.operators.evaluation import preview_rows, regression_metrics
from linktime.operators.hourly import clean_hourly, select_trainable_rows
from linktime.operators.skew import repartition_if_small
from linktime.operators.split import (
    HOURLY_SEED,
    held_out_rows,
    split_keyless_rows,
    training_rows,
)
from linktime.plans.runs import Run, RunFolder
from linktime.sources.hourly_csv import scan_hourly_csv
from linktime.sources.scratch import new_folder
from linktime.sources.tables import scan_hourly_parquet, write_table

FORMATS = ("csv", "parquet")
HOURLY_TREES = 50
HOURLY_PREVIEW_ROWS = 100


def run_hourly_job(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    output: str | None = None,
    *,
    learner: str = "linear",
    normalize: bool = False,
    seed: int = HOURLY_SEED,
) -> Run:
    """Run ``train_hourly_model`` on raw gzip CSV or already typed Parquet."""
    if file_format == "csv":
        hourly = convert_hourly_csv(spark, path, new_folder(spark, "hourly-typed"))
    elif file_format == "parquet":
        hourly = scan_hourly_parquet(spark, path)
    else:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    return train_hourly_model(hourly, learner, normalize, seed=seed, output=output)


def convert_hourly_csv(
    spark: SparkSession, csv_path: str, parquet_path: str
) -> DataFrame:
    """Parse the CSV once into typed hourly averages and return the written Parquet table.

    Gzip is not splittable, so input with few files is repartitioned before casting.
    """
    return write_table(
        clean_hourly(repartition_if_small(scan_hourly_csv(spark, csv_path))),
        parquet_path,
    )


def train_hourly_model(
    hourly: DataFrame,
    learner: str = "linear",
    normalize: bool = False,
    *,
    seed: int = HOURLY_SEED,
    output: str | None = None,
) -> Run:
    """Train on 80% of the valid rows, score all of them, and evaluate on the held-out 20%.

    If ``normalize`` is set, each row's feature vector is scaled to unit norm.
    """
    folder = RunFolder(hourly.sparkSession, f"hourly-{learner}", output)
    estimator = build_learner(learner, HOURLY_LABEL, seed, HOURLY_TREES)
    stages = [build_assembler(HOURLY_FEATURES)]
    if normalize:
        stages.append(build_normalizer())
        estimator.setFeaturesCol(NORMALIZED_FEATURES)

    split = split_hourly_rows(hourly, seed)
    model, scored = fit_and_score(training_rows(split), split, [*stages, estimator])
    predictions = folder.write_predictions(
        scored.select(*split.columns, HOURLY_PREDICTION)
    )

    held_out = held_out_rows(predictions)
    regressor = model.stages[-1]
    num_dropped = count_if(~is_finite(*HOURLY_FEATURES, HOURLY_LABEL))
    reports = {
        "row_counts": hourly.agg(
            count("*").alias("input_rows"), num_dropped.alias("dropped_rows")
        ),
        "input_preview": preview_rows(hourly, n=HOURLY_PREVIEW_ROWS),
        "preview": preview_rows(held_out, n=HOURLY_PREVIEW_ROWS),
        "metrics": regression_metrics(held_out, HOURLY_LABEL, HOURLY_PREDICTION),
    }
    if learner == "linear":
        reports["coefficients"] = explain.linear_coefficients(
            regressor, HOURLY_FEATURES
        )
    else:
        reports["importance"] = explain.gbt_feature_importance(
            regressor, HOURLY_FEATURES, positive_only=False
        )
    return folder.finish(predictions, reports, model)


def split_hourly_rows(hourly: DataFrame, seed: int = HOURLY_SEED) -> DataFrame:
    """Return the valid rows with an ``is_test`` flag. The split is independent of the label."""
    return split_keyless_rows(select_trainable_rows(hourly), seed=seed)


def hourly_linear_coefficients(hourly: DataFrame) -> DataFrame:
    """Return least-squares coefficients fitted on all valid rows; empty if no rows are valid."""
    valid_rows = select_trainable_rows(hourly)
    model = fit_linear(assemble_features(valid_rows, HOURLY_FEATURES), HOURLY_LABEL)
    coefficients = explain.linear_coefficients(model, HOURLY_FEATURES)
    return coefficients.limit(0) if valid_rows.isEmpty() else coefficients
