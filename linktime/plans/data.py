"""Training data preparation for all window models, from raw tables to samples."""

import logging
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal, Self, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linktime.columns import ALL_FEATURES, LEVELS, FeatureSet, traffic_columns
from linktime.functions.clock import WINDOW_SECONDS, Duration, duration_seconds
from linktime.functions.numbers import select_array_elements
from linktime.learning import boosting
from linktime.learning.halves import predict_windows
from linktime.learning.learners import Examples, Learner, Regressor, fit
from linktime.learning.model import WindowModel
from linktime.operators import training
from linktime.operators.samples import PackedLinks, finite_windows, sample_counts
from linktime.operators.windows import window_feature_stats
from linktime.parallel import run_in_parallel
from linktime.plans.runs import RunFolder
from linktime.settings import MAX_ASSEMBLED_ROWS
from linktime.sources.scratch import materialize
from linktime.sources.tables import scan_link_metadata, scan_traversals, write_table
from linktime.sources.window_store import find_window_stats, write_window_stats

log = logging.getLogger(__name__)

# How to handle window statistics that already exist in the output folder.
IfStored = Literal["refuse", "replace", "resume"]


@dataclass(frozen=True)
class TrainingData:
    """Window statistics and packed link attributes, both backed by materialized tables.

    Traversals are aggregated once and reused by every fit and report. Jobs split and filter the
    narrow ``windows`` DataFrame and pass the result to ``fit`` and ``predict``.
    """

    stats: DataFrame
    windows: DataFrame
    links: PackedLinks
    seconds: int
    features: FeatureSet

    @classmethod
    def from_stats(
        cls,
        stored_stats: DataFrame,
        links: PackedLinks,
        duration: Duration = WINDOW_SECONDS,
        features: FeatureSet = ALL_FEATURES,
    ) -> Self:
        """Build training data from already materialized window statistics."""
        windows = finite_windows(stored_stats, features)
        return cls(stored_stats, windows, links, duration_seconds(duration), features)

    @classmethod
    def from_traversals(
        cls,
        traversals: DataFrame,
        metadata: DataFrame,
        duration: Duration = WINDOW_SECONDS,
        features: FeatureSet = ALL_FEATURES,
    ) -> Self:
        """Aggregate traversals and materialize the statistics in the shared scratch folder."""
        stats = window_feature_stats(traversals, duration, features.levels)
        stored_stats, links = run_in_parallel(
            traversals.sparkSession,
            lambda: _materialize_without_aliases(stats, features.levels),
            lambda: PackedLinks.of(metadata, features),
        )
        return cls.from_stats(stored_stats, links, duration, features)

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        metadata_path: str,
        traversal_path: str,
        duration: Duration,
        output: str,
        features: FeatureSet = ALL_FEATURES,
        if_stored: IfStored = "refuse",
    ) -> Self:
        """Read the metadata and traversals, and store the window statistics under ``output``."""
        metadata = scan_link_metadata(spark, metadata_path)
        stored_stats, links = run_in_parallel(
            spark,
            lambda: export_window_stats(
                spark,
                traversal_path,
                duration,
                output,
                features.levels,
                if_stored=if_stored,
            ),
            lambda: PackedLinks.of(metadata, features),
        )
        return cls.from_stats(stored_stats, links, duration, features)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.stats.sparkSession

    @cached_property
    def samples(self) -> DataFrame:
        """The key, label and ``features`` of every window that is valid for training."""
        return self.links.assemble(self.windows)

    @property
    def counts(self) -> DataFrame:
        """Counts of joined rows, valid samples and dropped rows."""
        return sample_counts(self.stats, self.links, self.features)

    def narrowed(self, features: FeatureSet) -> Self:
        """Return a copy with the same samples, projected to a subset of the features."""
        traffic = select_array_elements(
            "traffic", self.features.traffic, features.traffic
        )
        attributes = select_array_elements(
            "attributes", self.features.attributes, features.attributes
        )
        return replace(
            self,
            windows=self.windows.withColumn("traffic", traffic),
            links=replace(
                self.links, rows=self.links.rows.withColumn("attributes", attributes)
            ),
            features=features,
        )

    def fit(
        self, learner: Learner, windows: DataFrame, count: int | None = None
    ) -> WindowModel:
        """Fit a learner on the samples in ``windows``. Pass ``count`` to skip counting them."""
        count = self.links.count_samples(windows) if count is None else count
        return WindowModel(
            self._fit(learner, windows, count), self.features, self.seconds, count
        )

    def fit_regressor(
        self, learner: Learner, windows: DataFrame, num_extra: int = 0
    ) -> Regressor:
        """Fit a regressor on windows with ``num_extra`` features appended to ``traffic``."""
        return self._fit(learner, windows, self.links.count_samples(windows), num_extra)

    def predict(self, model: WindowModel, windows: DataFrame) -> DataFrame:
        """Score the samples in ``windows``, replacing their features with a prediction."""
        return predict_windows(model, windows, self.links)

    def fits_in_halves(self, learner: Learner, count: int) -> bool:
        """Return whether to use factorized, binned training instead of assembling the samples."""
        return count > MAX_ASSEMBLED_ROWS.of(self.spark) and boosting.can_fit(learner)

    def _fit(
        self, learner: Learner, windows: DataFrame, count: int, num_extra: int = 0
    ) -> Regressor:
        if self.fits_in_halves(learner, count):
            return boosting.fit_factorized_gbt(
                learner, windows, self.links.usable, count
            )
        samples = Examples(
            self.links.assemble(windows),
            len(self.features.names) + num_extra,
            count,
            lambda num_tasks: self.links.assemble_in_order(windows, num_tasks),
        )
        return fit(learner, samples)


def export_window_stats(
    spark: SparkSession,
    traversal_path: str,
    duration: Duration,
    output: str,
    levels: int = LEVELS,
    *,
    single_file: bool = False,
    if_stored: IfStored = "refuse",
) -> DataFrame:
    """Write the traversals' window statistics under ``output`` and return the written table.

    With ``resume``, complete statistics for the same source path and window duration are reused
    without reading the traversals. Otherwise they are rebuilt.
    """
    if if_stored not in get_args(IfStored):
        raise ValueError(
            f"if_stored must be one of {', '.join(get_args(IfStored))}: {if_stored!r}"
        )
    if if_stored == "resume":
        stored_stats = find_window_stats(
            spark, output, duration, levels, traversal_path
        )
        if stored_stats is not None:
            log.info("reusing the window statistics below %s", output)
            return stored_stats
    stats = window_feature_stats(
        scan_traversals(spark, traversal_path), duration, levels
    )
    return write_window_stats(
        stats,
        output,
        duration,
        levels,
        single_file=single_file,
        replace=if_stored != "refuse",
        source=traversal_path,
    )


def build_training_table(
    spark: SparkSession,
    metadata_path: str,
    traversal_path: str,
    duration: Duration = WINDOW_SECONDS,
    levels: int = LEVELS,
    *,
    write_to: str | None = None,
    reports: str | None = None,
) -> DataFrame:
    """Build the packed training table and write ``row_count`` to a new folder under ``reports``.

    If ``write_to`` is set, the table is also written there, with one named column per statistic and
    attribute. The traversals are read once.
    """
    metadata = scan_link_metadata(spark, metadata_path)
    stats = window_feature_stats(
        scan_traversals(spark, traversal_path), duration, levels
    )
    stats = materialize(stats, "window-stats")
    if write_to:
        write_table(training.training_table(stats, metadata, levels), write_to)
    folder = RunFolder(spark, "training-table", reports)
    count_report = folder.write_report(
        "row_count", training.training_row_count(stats, metadata)
    )
    log.info("the training table has %d rows", count_report.first().row_count)
    return training.packed_training_table(stats, metadata, levels)


def _materialize_without_aliases(stats: DataFrame, levels: int) -> DataFrame:
    """Materialize ``stats`` without the redundant ``mean_*`` columns; restore them from ``avg_*``."""
    aliases = {f"mean_{name}": col(f"avg_{name}") for name in traffic_columns(levels)}
    stored_stats = materialize(stats.drop(*aliases), "window-stats")
    return stored_stats.withColumns(aliases).select(stats.columns)
