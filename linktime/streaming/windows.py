"""Live results per link and window: statistics, predictions and congestion alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from linktime.columns import LABEL, LEVELS, PREDICTION, WINDOW_KEY, traffic_columns
from linktime.functions.clock import (
    WINDOW_SECONDS,
    Duration,
    duration_seconds,
    hour_index,
)
from linktime.learning.model import WindowModel
from linktime.operators import windows
from linktime.operators.congestion import CONGESTION_FACTOR, is_congested
from linktime.operators.metadata import free_flow_times
from linktime.operators.samples import PackedLinks
from linktime.operators.traversals import filter_finite_times
from linktime.plans.scoring import score_windows
from linktime.schemas import traversal_schema
from linktime.sources.scratch import WorkFolder
from linktime.sources.versioned import Delivery
from linktime.streaming.live_table import LiveTable

ALERT_SECONDS = 300

_KEY_DDL = "link_id bigint, window_start bigint"


class LiveWindowStats(LiveTable):
    """Maintains window statistics as per-batch partial aggregates that are merged on read.

    The tasks that aggregate a batch also write it. Partitioning ``by_hour`` adds a second shuffle,
    which is only worthwhile when individual hours are read back.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        duration: Duration = WINDOW_SECONDS,
        levels: int = LEVELS,
        by_hour: bool = False,
    ):
        input_cols = ["link_id", "leave_time", LABEL, *traffic_columns(levels)]
        super().__init__(spark, folder, traversal_schema(levels), input_cols)
        self._seconds = duration_seconds(duration)
        self._levels = levels
        open_summary_table = partial(
            self._table,
            "summaries",
            partition=hour_index("window_start") if by_hour else None,
            combine=partial(windows.combine_summaries, levels=levels),
        )
        self._summaries = open_summary_table(windows.summary_schema(levels))
        # Only read() sets its own task count. Spark sizes a batch's tasks by compressed bytes, so
        # using the more compact column order there would put more windows in each task's memory.
        self._by_statistic = open_summary_table(
            windows.summary_schema(levels, by_statistic=True)
        )

    def apply(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        """Aggregate the batch's traversals and merge them into new or existing windows."""
        updates_df = windows.summarize_windows(batch_df, self._seconds, self._levels)
        self._summaries.commit(updates_df, batch_id)

    def read(self) -> DataFrame:
        """Return window statistics for all traversals processed so far."""
        return self._finished(self._by_statistic.read(spread_by=WINDOW_KEY))

    def _finished(self, summary_df: DataFrame) -> DataFrame:
        return windows.finish_summaries(summary_df, self._seconds, self._levels).drop(
            "window_end"
        )


class LiveWindowScores(LiveWindowStats):
    """Scores each window with a saved model, and rescores it whenever it receives new rows."""

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, metadata: DataFrame
    ):
        self._model = WindowModel.load(spark, model_path)
        levels = self._model.features.levels
        super().__init__(spark, folder, self._model.seconds, levels, by_hour=True)
        self._links = PackedLinks.of(metadata, self._model.features)
        self._predictions = self._keyed(
            "predictions",
            f"{_KEY_DDL}, {LABEL} double, {PREDICTION} double",
            hour_index("window_start"),
            WINDOW_KEY,
        )

    def apply(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        """Rescore the affected windows, deleting the prediction of any that a NaN invalidates."""
        super().apply(batch_df, batch_id)
        keys_df = (
            windows.assign_windows(batch_df, self._seconds)
            .select(*WINDOW_KEY)
            .distinct()
        )
        with WorkFolder(self.spark, "scoring") as work_dir:
            keys_df, partitions = self._predictions.stage(keys_df, work_dir)
            stats_df = self._finished(self._summaries.read(partitions, keys_df))
            scores_df = score_windows(self._model, stats_df, self._links)
            self._predictions.revise(
                scores_df, batch_id, self._predictions.read(partitions, keys_df)
            )

    def read(self) -> DataFrame:
        """Return the label and prediction for every valid window processed so far."""
        return self._predictions.read()


class LiveCongestionAlerts(LiveTable):
    """Tracks the sliding windows in which a link is congested. Later rows can retract an alert."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        metadata: DataFrame,
        length: Duration = ALERT_SECONDS,
        slide: Duration = WINDOW_SECONDS,
        factor: float = CONGESTION_FACTOR,
    ):
        super().__init__(
            spark, folder, traversal_schema(), ["link_id", "leave_time", LABEL]
        )
        self._length = duration_seconds(length)
        self._slide = duration_seconds(slide)
        if self._length % self._slide:
            raise ValueError(
                f"the length {length!r} is no multiple of the slide {slide!r}"
            )
        self._factor = factor
        self._free_flow = free_flow_times(metadata)
        base_ddl = f"{_KEY_DDL}, traversal_count bigint"
        hour = hour_index("window_start")
        self._totals = self._table(
            "totals", f"{base_ddl}, total_time double", hour, _merge_window_totals
        )
        self._alerts = self._keyed(
            "alerts",
            f"{base_ddl}, {LABEL} double, free_flow_time double",
            hour,
            WINDOW_KEY,
        )

    def apply(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        """Update the window totals and re-evaluate alerts for the affected windows."""
        with WorkFolder(self.spark, "alerts") as work_dir:
            updates_df, partitions = self._totals.stage(
                _merge_window_totals(self._sliding_totals(batch_df)), work_dir
            )
            self._totals.commit(updates_df, batch_id)
            keys_df = updates_df.select(*WINDOW_KEY)
            alerts_df = (
                self._totals.read(partitions, keys_df)
                .withColumn(LABEL, col("total_time") / col("traversal_count"))
                .join(self._free_flow, "link_id")
                .filter(is_congested(self._factor))
            )
            self._alerts.revise(
                alerts_df, batch_id, self._alerts.read(partitions, keys_df)
            )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read()

    def _sliding_totals(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate per slide interval so only totals are exploded into overlapping windows."""
        offsets = explode(lit(list(range(0, self._length, self._slide))))
        return (
            windows.assign_windows(filter_finite_times(batch_df), self._slide)
            .groupBy(*WINDOW_KEY)
            .agg(count("*").alias("traversal_count"), F.sum(LABEL).alias("total_time"))
            .withColumn("overlap", offsets)
            .withColumn("window_start", col("window_start") - col("overlap"))
            .drop("overlap")
        )


def _merge_window_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("traversal_count", "total_time"))
    return totals.groupBy(*WINDOW_KEY).agg(*sum_exprs)
