"""Samples with traffic features and link attributes binned to one byte per value before the join.

A tree only compares values with split thresholds. If every threshold is a bin edge, bin indices
are equivalent to the raw values for both training and prediction.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide
from pyspark.sql.types import StructType

from linktime.functions.numbers import select_array_elements
from linktime.learning import binned
from linktime.learning.binned import (
    ROOT,
    BinnedBlock,
    BoostingStep,
    narrowed,
    iter_tree_predictions,
    bin_features,
    to_blocks,
)
from linktime.learning.model import WindowModel
from linktime.operators.samples import PackedLinks
from linktime.settings import get_shuffle_partitions

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(binned)

MAX_BINS = 256

# Ascending bin edges, keyed by feature name or index. Traffic features come first.
BinEdges = Mapping[str | int, np.ndarray]


@dataclass(frozen=True)
class BinnedSamples:
    """Each row of ``blocks`` holds a ``BinnedBlock`` and its windows' non-feature ``columns``."""

    blocks: DataFrame
    columns: StructType
    cuts: BinEdges

    @classmethod
    def of(
        cls, windows: DataFrame, links: DataFrame, cuts: BinEdges, num_partitions: int
    ) -> Self:
        """Bin and join the inputs. The sort-merge join keeps each link's windows contiguous."""
        edges = list(cuts.values())

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                feature_col = batch.schema.names[0]
                width = len(batch.column(0)[0])
                column_edges = (
                    edges[:width] if feature_col == "traffic" else edges[-width:]
                )
                yield batch.set_column(
                    0, "bins", bin_features(batch.column(0), column_edges)
                )

        def bin_and_repartition(df: DataFrame, feature_col: str) -> DataFrame:
            df = df.withColumn("link_id", col("link_id").cast("bigint"))
            passthrough_schema = df.drop(feature_col).schema
            schema = StructType(
                [*StructType().add("bins", "binary"), *passthrough_schema]
            )
            df = df.select(feature_col, *passthrough_schema.names).mapInArrow(
                bin_batches, schema
            )
            # Rename after repartitioning: a join directly on two shuffles would be widened to the
            # session's shuffle partition count.
            return df.repartition(num_partitions, "link_id").withColumnRenamed(
                "bins", feature_col
            )

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table_and_block in to_blocks(batches):
                yield pa.record_batch({"block": [cloudpickle.dumps(table_and_block)]})

        joined_df = bin_and_repartition(windows, "traffic").join(
            bin_and_repartition(links, "attributes").hint("merge"), "link_id"
        )
        columns = joined_df.drop("traffic", "attributes").schema
        return cls(
            joined_df.mapInArrow(serialize_blocks, "block binary"), columns, cuts
        )

    @property
    def rows(self) -> DataFrame:
        """The samples without their features."""
        output_cols = self.columns.names
        return self._each_block(
            lambda table, _: table.select(output_cols), self.columns
        )

    def hiding(self, flag_cols: Collection[str]) -> Self:
        """Return a copy that omits ``flag_cols`` from the output but can still filter on them."""
        output_fields = [
            column for column in self.columns if column.name not in flag_cols
        ]
        return replace(self, columns=StructType(output_fields))

    def labelled(self, label: str, cuts: BinEdges, flag_col: str | None = None) -> RDD:
        """Return labelled training blocks, filtered on ``flag_col`` if given.

        Features are rebinned to ``cuts``, which must be a subset of the existing bin edges.
        """
        feature_indices = self._positions()
        bin_mappings = {
            feature_indices[name]: edges.searchsorted(
                np.append(self.cuts[name], np.inf)
            ).astype(np.uint8)
            for name, edges in cuts.items()
        }

        def to_training_block(row: Row) -> Iterator[BinnedBlock]:
            table, block = cloudpickle.loads(row.block)
            mask = table[flag_col].to_numpy() if flag_col else np.ones(len(table), bool)
            if mask.any():
                labels = table[label].to_numpy()[mask].astype(float)
                yield narrowed(block, mask, bin_mappings)._replace(residuals=labels)

        return self.blocks.rdd.flatMap(to_training_block)

    def predict(self, model: WindowModel) -> DataFrame:
        """Score the samples with a GBT model whose split thresholds are all in ``cuts``."""
        steps = self._steps(model)
        output_cols = self.columns.names
        prediction_col = model.regressor.getPredictionCol()

        def score_block(table: pa.Table, block: BinnedBlock) -> pa.Table:
            return table.select(output_cols).append_column(
                prediction_col, pa.array(sum(iter_tree_predictions(block, steps)))
            )

        return self._each_block(
            score_block, StructType(list(self.columns)).add(prediction_col, "double")
        )

    def rmse_by_tree_count(
        self, model: WindowModel, flag_col: str, flag_value: bool
    ) -> list[float | None]:
        """Return the RMSE after each tree for samples where ``flag_col`` equals ``flag_value``."""
        steps = self._steps(model)
        label = model.regressor.getLabelCol()

        def compute_block_errors(table: pa.Table, block: BinnedBlock) -> pa.Table:
            row_indices = np.flatnonzero(table[flag_col].to_numpy() == flag_value)
            sum_squares = []
            residuals = table[label].to_numpy().take(row_indices)
            for tree_predictions in iter_tree_predictions(block, steps):
                residuals = residuals - tree_predictions.take(row_indices)
                sum_squares.append((residuals**2).sum())
            counts = [len(row_indices)] * len(steps)
            return pa.table(
                {"tree": np.arange(len(steps)), "size": counts, "squares": sum_squares}
            )

        errors_df = self._each_block(
            compute_block_errors, "tree bigint, size bigint, squares double"
        )
        rmse_df = errors_df.groupBy("tree").agg(
            sqrt(try_divide(F.sum("squares"), F.sum("size")))
        )
        return [rmse for _, rmse in sorted(rmse_df.collect())]

    def _each_block(
        self,
        func: Callable[[pa.Table, BinnedBlock], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        def deserialize_and_apply(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for payload in batch["block"]:
                    yield from func(
                        *cloudpickle.loads(payload.as_buffer())
                    ).to_batches()

        return self.blocks.mapInArrow(deserialize_and_apply, schema)

    def _positions(self) -> dict[str | int, int]:
        return {name: index for index, name in enumerate(self.cuts)}

    def _steps(self, model: WindowModel) -> list[BoostingStep]:
        """Convert the model's trees to boosting steps over bin indices.

        Parents precede their children, so each node's heap index is assigned before it is visited.
        """
        feature_names = model.features.names
        feature_indices = self._positions()
        weights = model.regressor.treeWeights
        heap_indices = {}
        steps = [({}, {}) for _ in weights]
        for node in model.nodes:
            index, (splits, leaf_values) = (
                heap_indices.get((node.tree, node.id), ROOT),
                steps[node.tree],
            )
            if node.left < 0:
                leaf_values[index] = weights[node.tree] * node.prediction
                continue
            name = feature_names[node.feature]
            splits[index] = feature_indices[name], self.cuts[name].tolist().index(
                node.threshold
            )
            heap_indices |= {
                (node.tree, node.left): 2 * index,
                (node.tree, node.right): 2 * index + 1,
            }
        return steps


def predict_windows(
    model: WindowModel, windows: DataFrame, links: PackedLinks
) -> DataFrame:
    """Score the samples from ``finite_windows``, replacing their features with a prediction.

    If joining windows to links requires a shuffle, a GBT model's split thresholds are used to bin
    both sides first.
    """
    regressor = model.regressor
    if (
        links.small_enough_to_broadcast
        or not isinstance(regressor, GBTRegressionModel)
        or regressor.getMaxBins() > MAX_BINS
        or regressor.getLeafCol()
    ):
        return model.predict(links.assemble(windows))
    feature_names = model.features.names
    thresholds = {name: [] for name in feature_names}
    for node in model.nodes:
        if node.left >= 0:
            thresholds[feature_names[node.feature]].append(node.threshold)

    def prune_features(
        df: DataFrame, feature_col: str, names: list[str]
    ) -> tuple[DataFrame, list[str]]:
        """Drop features that no tree splits on, keeping at least one in ``feature_col``."""
        selected = [name for name in names if thresholds[name]] or names[:1]
        return (
            df.withColumn(
                feature_col, select_array_elements(feature_col, names, selected)
            ),
            selected,
        )

    windows, traffic_names = prune_features(windows, "traffic", model.features.traffic)
    links_df, attribute_names = prune_features(
        links.usable, "attributes", model.features.attributes
    )
    cuts = {
        name: np.unique(thresholds[name]) for name in traffic_names + attribute_names
    }
    samples = BinnedSamples.of(
        windows, links_df, cuts, get_shuffle_partitions(windows.sparkSession)
    )
    return samples.predict(model)
