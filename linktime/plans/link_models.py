"""Per-link mode of the main job: trains and evaluates a separate model for each listed link."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, when

from linktime.columns import ALL_FEATURES, LABEL, PREDICTION, WINDOW_KEY, FeatureSet
from linktime.functions.clock import Duration
from linktime.learning.per_link import LinkModels, fit_link_models
from linktime.operators import evaluation
from linktime.operators.ranking import top_rows
from linktime.operators.split import (
    SEED,
    held_out_rows,
    train_test_split,
    training_rows,
)
from linktime.operators.traversals import restrict_to_links
from linktime.parallel import run_in_parallel
from linktime.plans.data import IfStored, TrainingData
from linktime.plans.network_model import fit_network_model
from linktime.plans.runs import Run, RunFolder
from linktime.sources.link_list import scan_link_id_list


def run_per_link_job(
    spark: SparkSession,
    metadata_path: str,
    traversal_path: str,
    link_list_path: str,
    duration: Duration,
    output: str,
    *,
    features: FeatureSet = ALL_FEATURES,
    seed: int = SEED,
    if_stored: IfStored = "refuse",
) -> Run:
    """Write the window statistics under ``output``, then run ``train_per_link_models`` on them."""
    links = scan_link_id_list(spark, link_list_path)
    data = TrainingData.from_paths(
        spark, metadata_path, traversal_path, duration, output, features, if_stored
    )
    return train_per_link_models(data, links, seed=seed, output=output)


def train_per_link_models(
    data: TrainingData, links: DataFrame, *, seed: int = SEED, output: str | None = None
) -> Run:
    """Split the data, then train and evaluate a separate model for each link in ``links``.

    Links without training samples are reported as ``skipped`` and do not fail the job.
    """
    folder = RunFolder(data.spark, "per-link", output)
    models = fit_listed_links(data, links, seed)
    predictions = folder.write_predictions(evaluation.with_errors(models.predictions))
    held_out = evaluation.filter_scorable(held_out_rows(predictions))
    keys = ["link_id"]
    preview = top_rows(held_out, ["window_start"], evaluation.PREVIEW_ROWS, keys)
    reports = {
        "skipped": links.join(
            training_rows(predictions).select(keys), keys, "left_anti"
        ),
        "metrics": evaluation.regression_metrics(held_out, by=keys),
        "preview": preview.select(*evaluation.REPORT_COLUMNS),
        "extreme_errors": evaluation.extreme_errors(held_out, by=keys),
        "importance": models.importance,
    }
    return folder.finish(predictions, reports)


def network_versus_per_link_models(
    data: TrainingData, links: DataFrame, *, seed: int = SEED, output: str | None = None
) -> Run:
    """Compare the network and per-link models on ``links``, using the same train/test split."""
    folder = RunFolder(data.spark, "network-versus-per-link", output)
    link_models, network_model = run_in_parallel(
        data.spark,
        lambda: fit_listed_links(data, links, seed),
        lambda: fit_network_model(data, "gbt", seed),
    )
    network_predictions = data.predict(
        network_model, restrict_to_links(data.windows, links)
    )
    predictions = folder.write_predictions(
        link_models.predictions.withColumnRenamed(PREDICTION, "link_prediction")
        .join(network_predictions.select(*WINDOW_KEY, PREDICTION), list(WINDOW_KEY))
        .withColumnRenamed(PREDICTION, "network_prediction")
        .select(*WINDOW_KEY, LABEL, "is_test", "network_prediction", "link_prediction")
    )
    network_rmse, link_rmse = (
        sqrt(avg(F.pow(col(LABEL) - col(f"{mode}_prediction"), 2)))
        for mode in ("network", "link")
    )
    comparison = (
        held_out_rows(predictions)
        .groupBy("link_id")
        .agg(
            network_rmse.alias("network_rmse"),
            link_rmse.alias("link_rmse"),
            when(link_rmse < network_rmse, "link").otherwise("network").alias("better"),
        )
    )
    return folder.finish(predictions, {"comparison": comparison})


def fit_listed_links(
    data: TrainingData, links: DataFrame, seed: int = SEED
) -> LinkModels:
    """Fit the same models as ``train_per_link_models``, without writing reports."""
    usable_links = links.join(data.links.usable, "link_id", "left_semi")
    windows = train_test_split(restrict_to_links(data.windows, usable_links), seed=seed)
    return fit_link_models(windows, data.features.traffic)
