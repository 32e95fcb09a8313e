"""Single-pass means and co-moments of wide rows, sufficient for least squares and correlations."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-partition matrices are merged into this many groups before being collected to the driver.
_NUM_MERGE_GROUPS = 64

# Components with less than this fraction of the largest variance are treated as rounding noise.
_NUMERICAL_TOLERANCE = 1e-12

_SCHEMA = "count bigint, width bigint, values array<double>"


@dataclass(frozen=True)
class Moments:
    """Per-column minimum, maximum and mean of ``count`` rows, plus their co-moment matrix."""

    count: int
    least: np.ndarray
    greatest: np.ndarray
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        """Compute the moments of a matrix with at least one row."""
        means = matrix.mean(axis=0)
        deviations = matrix - means
        return cls(
            len(matrix),
            matrix.min(axis=0),
            matrix.max(axis=0),
            means,
            deviations.T @ deviations,
        )

    def merged(self, other: Self) -> Self:
        """Return the combined moments of both sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        delta = other.means - self.means
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return type(self)(
            count,
            np.minimum(self.least, other.least),
            np.maximum(self.greatest, other.greatest),
            self.means + delta * (other.count / count),
            self.products + other.products + correction,
        )

    @property
    def varies(self) -> np.ndarray:
        """Whether each column has more than one distinct value."""
        return self.least < self.greatest

    @property
    def correlations(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 where either column is constant."""
        return self.products * np.outer(self._scales, self._scales)

    def best_fit(self) -> tuple[np.ndarray, float]:
        """Return the least squares coefficients and intercept for predicting the last column.

        With collinear columns the solution is not unique. This one minimizes the norm of the
        standardized coefficients, so duplicate columns share their weight and constants get none.
        """
        scales = self._scales[:-1]
        inverse = np.linalg.pinv(
            self.correlations[:-1, :-1], _NUMERICAL_TOLERANCE, hermitian=True
        )
        coefficients = scales * (inverse @ (scales * self.products[:-1, -1]))
        return coefficients, float(self.means[-1] - self.means[:-1] @ coefficients)

    @property
    def _scales(self) -> np.ndarray:
        norms = np.sqrt(np.diag(self.products))
        return np.divide(
            1, norms, out=np.zeros(len(norms)), where=self.varies & (norms > 0)
        )


def compute_moments(df: DataFrame, values: Column) -> Moments | None:
    """Return the moments of equal-length arrays of finite doubles, or None if ``df`` is empty."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_and_serialize_moments(
            Moments.of(_batch_to_matrix(batch)) for batch in batches if len(batch)
        )

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_and_serialize_moments(_deserialize_moments(batches))

    partials_df = df.select(values.alias("values")).mapInArrow(
        summarize_partition, _SCHEMA
    )
    groups = partials_df.withColumn(
        "group", spark_partition_id() % _NUM_MERGE_GROUPS
    ).groupBy("group")
    partials = list(
        _deserialize_moments(
            groups.applyInArrow(merge_group, _SCHEMA).toArrow().to_batches()
        )
    )
    return reduce(Moments.merged, partials) if partials else None


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["values"].flatten().to_numpy().reshape(len(batch), -1)


def _merge_and_serialize_moments(
    partials: Iterator[Moments],
) -> Iterator[pa.RecordBatch]:
    if first := next(partials, None):
        total = reduce(Moments.merged, partials, first)
        width = len(first.means)
        values = np.vstack(
            [total.least, total.greatest, total.means, total.products]
        ).ravel()
        yield pa.record_batch(
            {"count": [total.count], "width": [width], "values": [values]}
        )


def _deserialize_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Moments]:
    for batch in filter(len, batches):
        for count, values in zip(
            batch["count"].to_pylist(), _batch_to_matrix(batch), strict=True
        ):
            stats = values.reshape(-1, batch["width"][0].as_py())
            yield Moments(count, *stats[:3], stats[3:])
