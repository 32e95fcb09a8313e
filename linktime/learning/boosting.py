"""Gradient-boosted tree training on large datasets with factorized window and link features.

MLlib shuffles, caches and scans a link's attributes once for each of its windows. Here traffic
features and link attributes are binned to one byte per value, shuffled once, and cached as
``binned`` blocks. Each tree level is one job that aggregates histograms for the smaller child of
each split; the sibling's histograms are derived by subtraction. Only bin edges and histograms are
collected to the driver.

The boosting algorithm and binning rule follow MLlib, and the result is an MLlib model.
"""

import math
import threading
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat, lit

from linktime.columns import WINDOW_KEY
from linktime.functions.draws import hash_uniform
from linktime.learning import binned
from linktime.learning.binned import (
    ROOT,
    update_residuals,
    compute_bin_edges,
    build_histograms,
    to_feature_matrix,
)
from linktime.learning.halves import MAX_BINS, BinnedSamples
from linktime.settings import get_parallelism

# Sample size for computing bin edges, or maxBins squared if that is larger. Trees use all rows.
_EDGE_SAMPLES = 10_000

_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 2_000_000

# Above this many tasks, histograms are merged on the executors first with treeReduce.
_MAX_DIRECT_TASKS = 48

# Residuals are re-cached every few trees and periodically recomputed from the labels, which keeps
# their lineage short without a checkpoint.
_TREES_PER_RENEWAL = 3
_TREES_PER_LINEAGE = 120

# Two concurrent fits use each other's idle time. More would only compete for the cache.
_fit_semaphore = threading.Semaphore(2)


@dataclass
class _Tree:
    """A tree fitted to ``scale`` times the residuals, with its ``weight`` in the ensemble."""

    scale: float
    weight: float
    splits: binned.Splits = field(default_factory=dict)
    # Per-node statistics: sample count, mean residual, and variance reduction of the split.
    counts: dict[int, int] = field(default_factory=dict)
    means: dict[int, float] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    @property
    def leaves(self) -> list[int]:
        return [node for node in self.means if node not in self.splits]

    @property
    def step(self) -> binned.BoostingStep:
        multiplier = self.weight * self.scale
        return self.splits, {
            node: multiplier * self.means[node] for node in self.leaves
        }


def can_fit(learner: object) -> bool:
    """Return whether the learner is a supported GBT: squared loss, no subsampling or weights."""
    return (
        isinstance(learner, GBTRegressor)
        and learner.getLossType() == "squared"
        and learner.getMaxBins() <= MAX_BINS
        and learner.getSubsamplingRate() == 1
        and learner.getFeatureSubsetStrategy() == "all"
        and not learner.getMinWeightFractionPerNode()
        and not any(map(learner.isSet, ("weightCol", "validationIndicatorCol")))
    )


def fit_factorized_gbt(
    learner: GBTRegressor, windows: DataFrame, links: DataFrame, count: int
) -> GBTRegressionModel:
    """Fit a GBT on ``count`` samples, using ``windows`` traffic and ``links`` attributes."""
    label = learner.getLabelCol()
    cuts = dict(enumerate(compute_split_thresholds(learner, windows, links, count)))
    spark = windows.sparkSession
    windows = windows.select("link_id", label, "traffic")
    samples = BinnedSamples.of(
        windows, links, cuts, get_block_partition_count(spark, count)
    )
    return fit_binned_gbt(
        spark, learner, samples.labelled(label, cuts), cuts.values(), count
    )


def fit_binned_gbt(
    spark: SparkSession,
    learner: GBTRegressor,
    blocks: RDD,
    cuts: Iterable[np.ndarray],
    count: int,
) -> GBTRegressionModel:
    """Fit a GBT on labelled blocks holding ``count`` samples binned by ``cuts``.

    Sums are exact, so the trees do not depend on the cluster, partitioning or row order. Ties
    between splits go to the first feature.
    """
    cuts = list(cuts)
    with _fit_semaphore:
        trees, squares = _fit_boosted_trees(
            learner, blocks, np.array([len(edges) + 1 for edges in cuts]), count
        )
    return _to_mllib_model(spark, learner, trees, cuts, iter(squares.tolist()))


def get_block_partition_count(spark: SparkSession, count: int) -> int:
    """Return the partition count: a multiple of the parallelism, unless there are few samples."""
    waves = math.ceil(count / (get_parallelism(spark) * _MAX_TASK_ROWS))
    return min(get_parallelism(spark) * waves, math.ceil(count / _MIN_TASK_ROWS))


def sample_windows_for_binning(
    learner: GBTRegressor, windows: DataFrame, count: int
) -> DataFrame:
    """Sample windows to compute bin edges for ``count`` rows. A lower count yields a superset."""
    random_value = hash_uniform(learner.getSeed(), lit("bin edges"), *WINDOW_KEY)
    return windows.filter(
        random_value < max(_EDGE_SAMPLES, learner.getMaxBins() ** 2) / count
    )


def compute_split_thresholds(
    learner: GBTRegressor, windows: DataFrame, links: DataFrame, count: int
) -> list[np.ndarray]:
    """Compute the candidate split thresholds for each feature."""
    max_bins = learner.getMaxBins()
    schema = "feature bigint, values array<double>"

    def transpose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = list(np.ascontiguousarray(to_feature_matrix(batch.column(0))))
            yield pa.record_batch({"feature": np.arange(len(values)), "values": values})

    def compute_feature_edges(group: pa.Table) -> pa.Table:
        cuts = compute_bin_edges(
            np.asarray(group["values"].combine_chunks().flatten()), max_bins
        )
        values = pa.array([cuts], pa.list_(pa.float64()))
        return pa.table({"feature": group["feature"][:1], "values": values})

    sampled_df = sample_windows_for_binning(learner, windows, count).select(
        "link_id", "traffic"
    )
    edges_df = (
        links.join(broadcast(sampled_df), "link_id")
        .select(concat("traffic", "attributes").alias("features"))
        .mapInArrow(transpose_batches, schema)
        .groupBy("feature")
        .applyInArrow(compute_feature_edges, schema)
    )
    return [np.array(cuts) for _, cuts in sorted(edges_df.collect())]


def _fit_boosted_trees(
    learner: GBTRegressor, labelled_rdd: RDD, sizes: np.ndarray, count: int
) -> tuple[list[_Tree], np.ndarray]:
    """Return the fitted trees and each leaf's sum of squared residuals, in tree and leaf order."""

    def apply_trees(blocks: RDD, fitted_trees: Sequence[_Tree]) -> RDD:
        steps = [tree.step for tree in fitted_trees]
        return blocks.map(lambda block: update_residuals(block, steps))

    trees, pending, counts = [], [], None
    cached = [labelled_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    try:
        unit = _compute_quantization_step(
            labelled_rdd.map(lambda block: float((block.residuals**2).sum())).sum(),
            count,
        )
        for iteration in range(max(1, learner.getMaxIter())):
            if len(pending) == _TREES_PER_RENEWAL:
                refresh_args = (
                    (cached[0], pending)
                    if iteration % _TREES_PER_LINEAGE
                    else (labelled_rdd, trees)
                )
                cached.append(
                    apply_trees(*refresh_args).persist(
                        StorageLevel.MEMORY_AND_DISK_DESER
                    )
                )
                pending = []
            # The first tree is fitted to the labels, and later ones to the gradient of the loss.
            tree = _Tree(2.0, learner.getStepSize()) if trees else _Tree(1.0, 1.0)
            blocks = apply_trees(cached[-1], pending)
            # Every root holds all the samples, so bin counts are only computed for the first tree.
            root_histograms = _histograms(
                blocks, {}, [ROOT], sizes, unit, with_counts=not trees
            )[ROOT]
            counts = counts if trees else root_histograms[0]
            _grow_tree(
                tree,
                learner,
                blocks,
                np.stack([counts, root_histograms[-1]]),
                sizes,
                unit,
            )
            trees.append(tree)
            pending.append(tree)
            if len(cached) > 1:
                cached.pop(0).unpersist()
        return trees, apply_trees(cached[0], pending).map(
            lambda block: block.squares
        ).reduce(np.add)
    finally:
        for blocks in cached:
            blocks.unpersist()


def _compute_quantization_step(sum_squared_labels: float, count: int) -> float:
    """Return a power-of-two step such that any sum of quantized residuals fits in 52 bits.

    The bound holds throughout training because the squared error never increases.
    """
    if not math.isfinite(sum_squared_labels):
        raise ValueError("the labels and the sum of their squares must be finite")
    return 2.0 ** (math.frexp(math.sqrt(sum_squared_labels) * math.sqrt(count))[1] - 52)


def _grow_tree(
    tree: _Tree,
    learner: GBTRegressor,
    blocks: RDD,
    root_histograms: np.ndarray,
    sizes: np.ndarray,
    unit: float,
) -> None:
    """Grow ``tree`` in place, level by level, starting from ``root_histograms``."""
    bin_to_feature = np.repeat(np.arange(len(sizes)), sizes)
    offsets = sizes.cumsum() - sizes
    min_rows = learner.getMinInstancesPerNode()

    def set_node_stats(node: int, row_count: int, residual_sum: int) -> None:
        tree.counts[node], tree.means[node] = int(row_count), float(
            residual_sum / row_count * unit
        )

    level = {ROOT: root_histograms}
    set_node_stats(ROOT, *level[ROOT][:, : sizes[0]].sum(1))
    for depth in range(1, learner.getMaxDepth() + 1):
        smaller_children = []
        for node, histograms in level.items():
            # Each feature's bins sum to the node totals, so one cumulative sum covers all features.
            totals = histograms[:, : sizes[0]].sum(1, keepdims=True)
            left = histograms.cumsum(1) - totals * bin_to_feature
            right = totals - left
            mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
                right[0], 1
            )
            gains = (mean_diff * unit / totals[0]) ** 2 * (1.0 * left[0] * right[0])
            gains[np.minimum(left[0], right[0]) < min_rows] = 0
            best = gains.argmax()
            if (
                gains[best] > 0
                and gains[best] * tree.scale**2 >= learner.getMinInfoGain()
            ):
                tree.splits[node] = int(bin_to_feature[best]), int(
                    best - offsets[bin_to_feature[best]]
                )
                tree.gains[node] = float(gains[best])
                set_node_stats(2 * node, *left[:, best])
                set_node_stats(2 * node + 1, *right[:, best])
                smaller_children.append(
                    min(2 * node, 2 * node + 1, key=tree.counts.get)
                )
        if not smaller_children or depth == learner.getMaxDepth():
            return
        child_histograms = _histograms(
            blocks, dict(tree.splits), smaller_children, sizes, unit
        )
        level = child_histograms | {
            node ^ 1: level[node // 2] - histograms
            for node, histograms in child_histograms.items()
        }


def _histograms(
    blocks: RDD,
    splits: binned.Splits,
    nodes: list[int],
    sizes: np.ndarray,
    unit: float,
    with_counts: bool = True,
) -> dict[int, np.ndarray]:
    """Return a row of counts and a row of residual sums over all feature bins for each node."""

    def merge_histograms(
        left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        return [np.add(*pair, dtype=np.int64) for pair in zip(left, right, strict=True)]

    partials = blocks.mapPartitions(
        lambda partition: [
            build_histograms(partition, splits, nodes, sizes, unit, with_counts)
        ]
    )
    depth = math.ceil(math.log(blocks.getNumPartitions(), _MAX_DIRECT_TASKS))
    total = (
        partials.treeReduce(merge_histograms, depth)
        if depth > 1
        else partials.reduce(merge_histograms)
    )
    return dict(zip(nodes, np.stack(total, axis=1), strict=True))


def _to_mllib_model(
    spark: SparkSession,
    learner: GBTRegressor,
    trees: Sequence[_Tree],
    cuts: Sequence[np.ndarray],
    squares: Iterator[float],
) -> GBTRegressionModel:
    """Build the model through the JVM, as MLlib has no Python constructor that accepts trees."""
    jvm = spark._jvm
    java_array = learner._new_java_array
    ml, double = jvm.org.apache.spark.ml, jvm.double
    leaf_cls = ml.tree.LeafNode
    internal_cls = ml.tree.InternalNode
    split_cls = ml.tree.ContinuousSplit
    variance_calculator_cls = (
        jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    )
    tree_cls = ml.regression.DecisionTreeRegressionModel

    def build_node(tree: _Tree, node: int, sum_squares: dict[int, float]) -> object:
        children = []
        if node in tree.splits:
            children = [
                build_node(tree, 2 * node + side, sum_squares) for side in (0, 1)
            ]
            sum_squares[node] = sum_squares[2 * node] + sum_squares[2 * node + 1]
        count = tree.counts[node]
        mean = tree.scale * tree.means[node]
        variance = max(0.0, sum_squares[node] / count - mean**2)
        stats = variance_calculator_cls(
            java_array([float(count), mean * count, sum_squares[node]], double), count
        )
        if not children:
            return leaf_cls(mean, variance, stats)
        feature, last_left_bin = tree.splits[node]
        split = split_cls(feature, float(cuts[feature][last_left_bin]))
        return internal_cls(
            mean, variance, tree.scale**2 * tree.gains[node], *children, split, stats
        )

    java_trees = []
    for index, tree in enumerate(trees):
        root = build_node(
            tree, ROOT, {node: tree.scale**2 * next(squares) for node in tree.leaves}
        )
        java_trees.append(tree_cls(f"{learner.uid}_{index}", root, len(cuts)))
    weights = java_array([tree.weight for tree in trees], double)
    model = GBTRegressionModel(
        ml.regression.GBTRegressionModel(
            learner.uid, java_array(java_trees, tree_cls), weights, len(cuts)
        )
    )
    learner._copyValues(model._resetUid(learner.uid))._transfer_params_to_java()
    return model
