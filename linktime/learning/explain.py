"""Model explanations: global feature importance and per-prediction feature contributions."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, get, posexplode

from linktime.learning.features import FEATURES, ensure_feature_vectors
from linktime.sources import files
from linktime.sources.scratch import new_folder
from linktime.sources.tables import create_local_dataframe

# Placeholder feature name for a prediction's baseline value in the contributions output.
BASELINE = "(baseline)"

_BASELINE_INDEX = -1


def gbt_feature_importance(
    model: GBTRegressionModel, feature_names: Sequence[str], positive_only: bool = True
) -> DataFrame:
    """Return each feature's share of the total squared error reduction and its rank (``position``).

    By default, only features with positive importance are listed, in descending order. Otherwise,
    all features are listed in input order.
    """
    importances = dict(
        zip(feature_names, model.featureImportances.toArray().tolist(), strict=True)
    )
    ranks = _positions(importances)
    selected_names = (
        [name for name in ranks if importances[name] > 0]
        if positive_only
        else feature_names
    )
    return create_local_dataframe(
        SparkSession.active(),
        ((name, importances[name], ranks[name]) for name in selected_names),
        "feature string, importance double, position int",
    )


def gain_and_split_importance(
    model: GBTRegressionModel, feature_names: Sequence[str]
) -> DataFrame:
    """Return the total ``gain``, number of ``splits`` and both ranks for each split feature."""
    gains, splits = Counter(), Counter()
    internal_nodes = [node for node in load_tree_nodes(model) if node.left >= 0]
    for node in sorted(internal_nodes, key=lambda node: node.feature):
        gains[feature_names[node.feature]] += node.gain
        splits[feature_names[node.feature]] += 1
    gain_ranks = _positions(gains)
    split_ranks = _positions(splits)
    return create_local_dataframe(
        SparkSession.active(),
        (
            (name, gains[name], splits[name], gain_ranks[name], split_ranks[name])
            for name in gain_ranks
        ),
        "feature string, gain double, splits bigint, gain_position int, split_position int",
    )


def gain_importance(
    model: GBTRegressionModel, feature_names: Sequence[str]
) -> DataFrame:
    """Rank the features used in splits by total squared error reduction, in descending order."""
    ranked_df = gain_and_split_importance(model, feature_names).withColumnRenamed(
        "gain_position", "position"
    )
    return ranked_df.select("feature", "gain", "position").orderBy("position")


def split_importance(
    model: GBTRegressionModel, feature_names: Sequence[str]
) -> DataFrame:
    """Rank the features used in splits by split count, in descending order."""
    ranked_df = gain_and_split_importance(model, feature_names).withColumnRenamed(
        "split_position", "position"
    )
    return ranked_df.select("feature", "splits", "position").orderBy("position")


def linear_coefficients(
    model: LinearRegressionModel, feature_names: Sequence[str]
) -> DataFrame:
    """Return non-zero coefficients with their feature index (``position``), then the intercept."""
    coefficients = model.coefficients.toArray().tolist()
    terms = [
        (feature_names[i], i, value)
        for i, value in enumerate(coefficients)
        if value != 0
    ]
    return create_local_dataframe(
        SparkSession.active(),
        [*terms, ("intercept", len(feature_names), model.intercept)],
        "term string, position int, coefficient double",
    )


def feature_contributions(
    model: GBTRegressionModel, feature_names: Sequence[str], samples: DataFrame
) -> DataFrame:
    """Decompose each prediction into one ``contribution`` per feature on its decision paths.

    The change in expected value at each split is attributed to the split feature. Together with
    the ``BASELINE`` row, the contributions sum to the prediction. Columns other than ``features``
    are preserved and must uniquely identify each sample.
    """
    key_cols = [name for name in samples.columns if name != FEATURES] + [
        model.getPredictionCol()
    ]
    scored_df = model.transform(
        ensure_feature_vectors(samples), {model.leafCol: "leaves"}
    )
    # Safe to broadcast: with one row per leaf and level, this table is no larger than the model.
    leaf_contributions_df = create_local_dataframe(
        samples.sparkSession,
        _iter_leaf_contributions(model, feature_names),
        "tree int, leaf double, index int, feature string, credit double",
    )
    return (
        scored_df.withColumn(FEATURES, vector_to_array(FEATURES))
        .select(
            *key_cols,
            FEATURES,
            posexplode(vector_to_array("leaves")).alias("tree", "leaf")
        )
        .join(broadcast(leaf_contributions_df), ["tree", "leaf"])
        .groupBy(*key_cols, "feature", get(FEATURES, "index").alias("feature_value"))
        .agg(F.sum("credit").alias("contribution"))
    )


def load_tree_nodes(model: GBTRegressionModel) -> list[Row]:
    """Save the model and read back its tree nodes, which MLlib only exposes in a saved model.

    ``left`` and ``right`` are child node ids, negative for leaves. ``gain`` is the reduction in
    the sum of squared errors of the tree's target.
    """
    spark = SparkSession.active()
    model_dir = new_folder(spark, "trees")
    model.save(model_dir)
    nodes_df = spark.read.parquet(files.join(model_dir, "data")).selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.gain * nodeData.rawCount AS gain",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    )
    return sorted(nodes_df.collect())


def _iter_leaf_contributions(
    model: GBTRegressionModel, feature_names: Sequence[str]
) -> Iterator[tuple]:
    nodes = {(node.tree, node.id): node for node in load_tree_nodes(model)}

    def iter_paths(
        node: Row, path: list[tuple[int, float]]
    ) -> Iterator[list[tuple[int, float]]]:
        if node.left < 0:
            yield path
            return
        for child in (nodes[node.tree, node.left], nodes[node.tree, node.right]):
            yield from iter_paths(
                child, [*path, (node.feature, child.prediction - node.prediction)]
            )

    for tree_id, weight in enumerate(model.treeWeights):
        root = nodes[tree_id, 0]
        for leaf_index, path in enumerate(
            iter_paths(root, [(_BASELINE_INDEX, root.prediction)])
        ):
            for feature_index, delta in path:
                name = (
                    BASELINE
                    if feature_index == _BASELINE_INDEX
                    else feature_names[feature_index]
                )
                yield tree_id, leaf_index, feature_index, name, weight * delta


def _positions(scores: dict[str, float]) -> dict[str, int]:
    """Return 1-based ranks by descending score. Ties keep the order of ``scores``."""
    sorted_names = sorted(scores, key=scores.get, reverse=True)
    return {name: rank for rank, name in enumerate(sorted_names, 1)}
