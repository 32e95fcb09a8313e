"""Stream the prediction log to track each model's latest predictions and its error over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, unix_seconds, when, window

from linktime.columns import LABEL, PREDICTION
from linktime.functions.clock import (
    DAY,
    Duration,
    duration_seconds,
    hour_index,
    window_index,
)
from linktime.functions.numbers import is_finite
from linktime.operators.prediction_log import LOG_KEY, latest_predictions
from linktime.schemas import prediction_log_schema
from linktime.sources.versioned import Delivery
from linktime.streaming.live_table import LiveTable

ERROR_PERIOD_SECONDS = 600


class LatestPredictions(LiveTable):
    """Tracks the latest prediction per model, link and window. Stale rows never overwrite it."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = prediction_log_schema()
        super().__init__(spark, folder, schema, schema.names)
        hour = hour_index("window_start")
        self._latest = self._table("latest", schema.toDDL(), hour, latest_predictions)

    def apply(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        """Upsert the batch's latest prediction for each key."""
        self._latest.commit(latest_predictions(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Return one row per model, link and window."""
        return self._latest.read().select(*LOG_KEY, LABEL, PREDICTION, "scored_at")


class LiveModelError(LiveTable):
    """Tracks error metrics per model and scoring period, with one state store row for each pair."""

    def __init__(
        self, spark: SparkSession, folder: str, period: Duration = ERROR_PERIOD_SECONDS
    ):
        input_cols = ["model_name", LABEL, PREDICTION, "scored_at"]
        super().__init__(spark, folder, prediction_log_schema(), input_cols)
        self._period = f"{duration_seconds(period)} seconds"
        self._errors = self._keyed(
            "errors",
            "model_name string, period_start bigint, row_count bigint, usable_count bigint, "
            "mae double, rmse double",
            window_index("period_start", DAY),
            ["model_name", "period_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Count all rows and compute MAE and RMSE over those with a finite label and prediction."""
        residual = when(is_finite(LABEL, PREDICTION), col(LABEL) - col(PREDICTION))
        return (
            stream_df.groupBy("model_name", window("scored_at", self._period))
            .agg(
                count("*").alias("row_count"),
                count(residual).alias("usable_count"),
                avg(F.abs(residual)).alias("mae"),
                sqrt(avg(residual * residual)).alias("rmse"),
            )
            .withColumn("period_start", unix_seconds("window.start"))
            .drop("window")
        )

    def apply(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        """Upsert the periods whose metrics have changed."""
        self._errors.revise(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return one row per model and non-empty period."""
        return self._errors.read()
