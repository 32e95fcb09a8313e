"""Queries that train, explain and evaluate the window models."""

from pyspark.sql import DataFrame, SparkSession

from linktime.functions.clock import WINDOW_SECONDS
from linktime.learning import explain
from linktime.operators.traversals import restrict_to_links
from linktime.plans import (
    forecast,
    link_models,
    network_model,
    road_changes,
    scoring,
    studies,
)
from linktime.plans.data import IfStored, TrainingData, export_window_stats
from linktime.plans.runs import Run
from linktime.queries.inputs import write_link_list_file
from linktime.queries.windows import training_data
from linktime.sources.link_list import distinct_link_ids, parse_list_lines
from linktime.sources.scratch import new_folder
from linktime.sources.tables import DataFolder

_ERROR_COLUMNS = ("absErr", "percentErr")


def train_and_save_morning_model(data: DataFolder) -> str:
    """Train on the windows before noon, save the model, and return its path."""
    model = scoring.train_until(data.traversals, data.link_metadata, scoring.NOON)
    return model.save(data.spark, new_folder(data.spark, "model"))


def train_network_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main GBT network job and return predictions and errors for all samples."""
    return _network_job(DataFolder(spark, data_dir), "gbt").predictions


def train_network_histogram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the network job with the histogram GBT, which uses more iterations and bins."""
    return _network_job(DataFolder(spark, data_dir), "histogram").predictions.drop(
        *_ERROR_COLUMNS
    )


def train_network_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the network job with linear regression on all 366 features."""
    return _network_job(DataFolder(spark, data_dir), "linear").predictions.drop(
        *_ERROR_COLUMNS
    )


def resume_network_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the window statistics, then resume the network job from them."""
    data = DataFolder(spark, data_dir)
    output_dir = new_folder(spark, "network-job")
    export_window_stats(spark, data.path("traversals"), WINDOW_SECONDS, output_dir)
    return _network_job(data, "gbt", output_dir, "resume").predictions.drop(
        *_ERROR_COLUMNS
    )


def train_per_link_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per listed link and return predictions for all of that link's samples."""
    data = DataFolder(spark, data_dir)
    run = link_models.run_per_link_job(
        spark,
        data.path("link_metadata"),
        data.path("traversals"),
        write_link_list_file(data),
        WINDOW_SECONDS,
        new_folder(spark, "per-link-job"),
    )
    return run.predictions.drop(*_ERROR_COLUMNS)


def per_link_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank traffic features by their share of total gain in each listed link's model."""
    data = DataFolder(spark, data_dir)
    links_df = _listed_links(spark, data_dir)
    listed_traversals_df = restrict_to_links(data.traversals, links_df)
    dataset = TrainingData.from_traversals(listed_traversals_df, data.link_metadata)
    return link_models.fit_listed_links(dataset, links_df).importance


def network_versus_per_link_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all samples of the listed links with both the network and per-link models."""
    dataset = training_data(spark, data_dir)
    links_df = _listed_links(spark, data_dir)
    return link_models.network_versus_per_link_models(dataset, links_df).predictions


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their share of the network model's error reduction."""
    model = network_model.fit_network_model(training_data(spark, data_dir), "gbt")
    return explain.gbt_feature_importance(model.regressor, model.features.names)


def gain_and_split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the histogram GBT model's features by total gain and by split count."""
    model = network_model.fit_network_model(training_data(spark, data_dir), "histogram")
    return explain.gain_and_split_importance(model.regressor, model.features.names)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero coefficients and the intercept of the linear network model."""
    model = network_model.fit_network_model(training_data(spark, data_dir), "linear")
    return explain.linear_coefficients(model.regressor, model.features.names)


def explain_single_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test set prediction into feature contributions."""
    return network_model.explain_held_out_predictions(training_data(spark, data_dir))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on morning data, then use it to score the windows from noon on."""
    data = DataFolder(spark, data_dir)
    return scoring.run_scoring_job(
        spark,
        train_and_save_morning_model(data),
        data.path("link_metadata"),
        data.path("traversals"),
        new_folder(spark, "scores"),
        since=scoring.NOON,
    )


def forecast_next_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each link's travel time in the next window from the current window."""
    return forecast.forecast_next_window(training_data(spark, data_dir)).predictions


def travel_time_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel time predictions with 90% prediction intervals."""
    return forecast.prediction_intervals(training_data(spark, data_dir)).predictions


def cross_validate_unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from cross-validation grouped by link."""
    return studies.cross_validate_unseen_links(
        training_data(spark, data_dir)
    ).predictions


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors by tree depth and count, then test and save the best model."""
    return studies.tune_boosted_trees(
        training_data(spark, data_dir), new_folder(spark, "model")
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network model's training and test error after each boosting iteration."""
    return studies.boosting_error_curve(training_data(spark, data_dir))


def neighbourhood_depth_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test errors across neighbourhood depths and with flow capacity ratios added."""
    data = DataFolder(spark, data_dir)
    return studies.neighbourhood_depth_study(data.traversals, data.link_metadata)


def window_duration_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dataset size and test errors across four window durations."""
    data = DataFolder(spark, data_dir)
    return studies.window_duration_study(data.traversals, data.link_metadata)


def what_if_road_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each link's travel time before and after the planned road changes."""
    data = DataFolder(spark, data_dir)
    return road_changes.what_if_road_changes(
        data.traversals, data.link_nodes, data.link_metadata, data.road_changes
    )


def _listed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_link_ids(parse_list_lines(DataFolder(spark, data_dir).link_list))


def _network_job(
    data: DataFolder,
    learner: str,
    output: str | None = None,
    if_stored: IfStored = "refuse",
) -> Run:
    return network_model.run_network_job(
        data.spark,
        data.path("link_metadata"),
        data.path("traversals"),
        WINDOW_SECONDS,
        output or new_folder(data.spark, "network-job"),
        learner=learner,
        if_stored=if_stored,
    )
