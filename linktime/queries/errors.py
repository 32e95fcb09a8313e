"""Error analysis queries over the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from linktime.operators import evaluation, prediction_log
from linktime.plans.runs import RunFolder
from linktime.queries import sql
from linktime.sources.tables import DataFolder

_ABS_ERR = "abs(travel_time - Predictedtravel_time) AS absErr"
_PERCENT_ERR = (
    "100 * (travel_time - Predictedtravel_time) / nullif(travel_time, 0) AS percentErr"
)
_ERRORS = f"""(
    SELECT *, {_ABS_ERR}, {_PERCENT_ERR} FROM past_predictions
    WHERE isfinite(travel_time) AND isfinite(Predictedtravel_time)
)"""
_VALUES = "travel_time, Predictedtravel_time, absErr, percentErr"
_METRICS = sql.metrics("travel_time", "Predictedtravel_time")


def _top_ten(order_by: str, by: str = "model_name", where: str = "true") -> str:
    return f"""
        SELECT link_id, {_VALUES}, window_start, model_name, row_number() OVER (
            PARTITION BY {by}
            ORDER BY {order_by}, link_id, window_start, travel_time, Predictedtravel_time
        )::INT AS position
        FROM {_ERRORS} WHERE {where} QUALIFY position <= 10
    """


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).past_predictions


def _errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_log.logged_errors(_read_prediction_log(spark, data_dir)).drop(
        "scored_at"
    )


def absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged prediction with its absolute error."""
    return evaluation.absolute_error(_read_prediction_log(spark, data_dir))


ABSOLUTE_ERROR_SQL = f"SELECT *, {_ABS_ERR} FROM past_predictions"


def percent_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged prediction with its signed percent error."""
    return evaluation.percent_error(_read_prediction_log(spark, data_dir))


PERCENT_ERROR_SQL = f"SELECT *, {_PERCENT_ERR} FROM past_predictions"


def prediction_errors(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Add absolute and percent errors to the logged predictions, and write a 50-row ``preview``."""
    errors = evaluation.with_errors(_read_prediction_log(spark, data_dir))
    preview = evaluation.preview_rows(errors, evaluation.REPORT_COLUMNS)
    RunFolder(spark, "prediction-errors", reports).write_report("preview", preview)
    return errors


PREDICTION_ERRORS_SQL = f"SELECT *, {_ABS_ERR}, {_PERCENT_ERR} FROM past_predictions"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of the first 50 scorable predictions, ordered by ``window_start``."""
    columns = evaluation.REPORT_COLUMNS
    errors = _errors(spark, data_dir)
    return evaluation.preview_rows(errors, columns, order_by=["window_start", *columns])


PREVIEW_ROWS_SQL = f"""
    SELECT link_id, {_VALUES} FROM {_ERRORS} ORDER BY window_start, link_id, {_VALUES} LIMIT 50
"""


def largest_absolute_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the largest absolute error per model."""
    return evaluation.largest_absolute_errors(
        _errors(spark, data_dir), by=["model_name"]
    )


LARGEST_ABSOLUTE_ERRORS_SQL = _top_ten("absErr DESC")


def smallest_absolute_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the smallest absolute error per model."""
    return evaluation.smallest_absolute_errors(
        _errors(spark, data_dir), by=["model_name"]
    )


SMALLEST_ABSOLUTE_ERRORS_SQL = _top_ten("absErr")


def highest_percent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten under-predictions by percent error."""
    return evaluation.highest_percent_errors(
        _errors(spark, data_dir), by=["model_name"]
    )


HIGHEST_PERCENT_ERRORS_SQL = _top_ten("percentErr DESC NULLS LAST")


def lowest_percent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten over-predictions by percent error. Zero labels sort first."""
    return evaluation.lowest_percent_errors(_errors(spark, data_dir), by=["model_name"])


LOWEST_PERCENT_ERRORS_SQL = _top_ten("percentErr NULLS FIRST")


def extreme_errors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ten worst, best, most over-predicted and most under-predicted rows."""
    return prediction_log.extreme_errors_report(_read_prediction_log(spark, data_dir))


EXTREME_ERRORS_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT model_name, '{name}' AS list_name, position, link_id, window_start, {_VALUES}
    FROM ({subquery})
    """
    for name, subquery in {
        "largest_abs": LARGEST_ABSOLUTE_ERRORS_SQL,
        "smallest_abs": SMALLEST_ABSOLUTE_ERRORS_SQL,
        "highest_percent": HIGHEST_PERCENT_ERRORS_SQL,
        "lowest_percent": LOWEST_PERCENT_ERRORS_SQL,
        "lowest_defined_percent": _top_ten(
            "percentErr", where="percentErr IS NOT NULL"
        ),
    }.items()
)


def worst_errors_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the largest absolute error per model and link."""
    keys = ["model_name", "link_id"]
    largest_errors = evaluation.largest_absolute_errors(
        _errors(spark, data_dir), by=keys
    )
    return largest_errors.select(
        *keys, "position", "window_start", *evaluation.REPORT_COLUMNS[1:]
    )


WORST_ERRORS_PER_LINK_SQL = f"""
    SELECT model_name, link_id, position, window_start, {_VALUES}
    FROM ({_top_ten("absErr DESC", by="model_name, link_id")})
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R2 per model over the whole network."""
    return evaluation.regression_metrics(
        _read_prediction_log(spark, data_dir), by=["model_name"]
    )


REGRESSION_METRICS_SQL = f"SELECT model_name, {_METRICS} FROM {_ERRORS} GROUP BY 1"


def regression_metrics_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R2 per model and link."""
    return evaluation.regression_metrics(
        _read_prediction_log(spark, data_dir), by=["model_name", "link_id"]
    )


REGRESSION_METRICS_PER_LINK_SQL = f"""
    SELECT model_name, link_id, {_METRICS} FROM {_ERRORS} GROUP BY 1, 2
"""


def errors_by_road_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's errors by lane count, by free-flow speed and by hour."""
    data = DataFolder(spark, data_dir)
    return prediction_log.errors_by_road_and_hour(
        data.past_predictions, data.link_metadata
    )


ERRORS_BY_ROAD_AND_HOUR_SQL = " UNION ALL ".join(
    f"""
    SELECT model_name, '{dimension}' AS dimension, {bucket} AS bucket, count(*) AS row_count,
           avg(travel_time) AS mean_label, avg(Predictedtravel_time) AS mean_prediction,
           avg(absErr) AS mae, sqrt(avg(absErr * absErr)) AS rmse
    FROM {_ERRORS} JOIN link_metadata USING (link_id) GROUP BY 1, 3
    """
    for dimension, bucket in {
        "lanes": sql.fill_zero("lanes"),
        "free_speed": sql.fill_zero("free_speed"),
        "hour": "floor(window_start / 3600)",
    }.items()
)


def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on only the windows that both have scored."""
    return prediction_log.compare_models_paired(_read_prediction_log(spark, data_dir))


COMPARE_MODELS_PAIRED_SQL = f"""
    WITH latest AS (
        SELECT * FROM {_ERRORS} QUALIFY row_number() OVER (
            PARTITION BY model_name, link_id, window_start ORDER BY scored_at DESC, absErr DESC
        ) = 1
    )
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_windows,
           avg(a.absErr) AS mae_a, avg(b.absErr) AS mae_b,
           count(*) FILTER (a.absErr < b.absErr) AS wins_a,
           count(*) FILTER (b.absErr < a.absErr) AS wins_b,
           count(*) FILTER (a.absErr = b.absErr) AS draws
    FROM latest a JOIN latest b USING (link_id, window_start)
    WHERE a.model_name < b.model_name GROUP BY 1, 2
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each model's absolute and percent errors."""
    return prediction_log.approx_error_quantiles(_read_prediction_log(spark, data_dir))


def bootstrap_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's mean absolute error."""
    return prediction_log.bootstrap_error_intervals(
        _read_prediction_log(spark, data_dir)
    )
