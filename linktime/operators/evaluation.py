"""Model evaluation: per-row errors, aggregate regression metrics and top-k error rankings."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    get,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from linktime.columns import LABEL, PREDICTION, WINDOW_KEY
from linktime.functions.draws import hash_randint
from linktime.functions.moments import variance
from linktime.functions.numbers import is_finite
from linktime.operators.ranking import top_rows
from linktime.operators.skew import skew_join
from linktime.sources.scratch import materialize

# Default row limits for the error reports.
PREVIEW_ROWS = 50
TOP_ROWS = 10

REPORT_COLUMNS = ("link_id", LABEL, PREDICTION, "absErr", "percentErr")

_TIE_BREAKERS = (*WINDOW_KEY, LABEL, PREDICTION)
_BUCKETS_PER_RANK = 8


@dataclass(frozen=True)
class Ranking:
    """A sort specification for ranking predictions by an error column.

    Null errors, such as the percent error for a label of 0, compare lower than all other values.
    """

    error: str
    descending: bool
    skip_undefined: bool = False

    @property
    def order(self) -> Column:
        """The sort order."""
        return (
            desc_nulls_last(self.error)
            if self.descending
            else asc_nulls_first(self.error)
        )

    def candidates(self, errors: DataFrame) -> DataFrame:
        """Return the rows to rank, dropping null errors if ``skip_undefined`` is set."""
        return (
            errors.filter(col(self.error).isNotNull())
            if self.skip_undefined
            else errors
        )


RANKINGS = {
    "largest_abs": Ranking("absErr", descending=True),
    "smallest_abs": Ranking("absErr", descending=False),
    "highest_percent": Ranking("percentErr", descending=True),
    "lowest_percent": Ranking("percentErr", descending=False),
    "lowest_defined_percent": Ranking(
        "percentErr", descending=False, skip_undefined=True
    ),
}


def filter_scorable(
    df: DataFrame, label: str = LABEL, prediction: str = PREDICTION
) -> DataFrame:
    """Keep rows whose label and prediction are both finite."""
    return df.filter(is_finite(label, prediction))


def absolute_error(
    df: DataFrame, label: str = LABEL, prediction: str = PREDICTION
) -> DataFrame:
    """Add ``absErr``, the absolute difference between label and prediction."""
    return df.withColumn("absErr", F.abs(_residual(label, prediction)))


def percent_error(
    df: DataFrame, label: str = LABEL, prediction: str = PREDICTION
) -> DataFrame:
    """Add ``percentErr``: positive for an under-predicted positive label, null for a label of 0."""
    return df.withColumn(
        "percentErr", try_divide(100 * _residual(label, prediction), label)
    )


def with_errors(
    df: DataFrame, label: str = LABEL, prediction: str = PREDICTION
) -> DataFrame:
    """Add both ``absErr`` and ``percentErr``."""
    return percent_error(absolute_error(df, label, prediction), label, prediction)


def regression_metrics(
    df: DataFrame,
    label: str = LABEL,
    prediction: str = PREDICTION,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count``, ``mse``, ``rmse``, ``mae`` and ``r2`` over scorable rows in one pass.

    An undefined metric, such as R2 for constant labels, is null and does not affect other groups.
    """
    residual = _residual(label, prediction)
    mse = avg(residual * residual)
    return (
        filter_scorable(df, label, prediction)
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            avg(F.abs(residual)).alias("mae"),
            (1 - try_divide(mse, variance(label))).alias("r2"),
        )
    )


def preview_rows(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    n: int = PREVIEW_ROWS,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is empty."""
    preview = (df.orderBy(*order_by) if order_by else df).limit(n)
    return preview.select(*columns) if columns else preview


def ranked_errors(
    errors: DataFrame, ranking: str, k: int = TOP_ROWS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group for one of the ``RANKINGS``, with report columns first.

    Ties are broken by link, window, label and prediction, all ascending.
    """
    spec = RANKINGS[ranking]
    tie_breakers = [
        name for name in _TIE_BREAKERS if name in errors.columns and name not in by
    ]
    top_k = top_rows(spec.candidates(errors), [spec.order, *tie_breakers], k, by)
    report_cols = [name for name in REPORT_COLUMNS if name in top_k.columns]
    return top_k.select(
        *report_cols, *(name for name in top_k.columns if name not in report_cols)
    )


def largest_absolute_errors(
    errors: DataFrame, k: int = TOP_ROWS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the largest absolute error per group."""
    return ranked_errors(errors, "largest_abs", k, by)


def smallest_absolute_errors(
    errors: DataFrame, k: int = TOP_ROWS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the smallest absolute error per group."""
    return ranked_errors(errors, "smallest_abs", k, by)


def highest_percent_errors(
    errors: DataFrame, k: int = TOP_ROWS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the highest percent error (most under-predicted) per group."""
    return ranked_errors(errors, "highest_percent", k, by)


def lowest_percent_errors(
    errors: DataFrame,
    k: int = TOP_ROWS,
    by: Sequence[str] = (),
    skip_undefined: bool = False,
) -> DataFrame:
    """Return the ``k`` rows with the lowest percent error (most over-predicted) per group.

    Rows with a label of 0 sort first unless ``skip_undefined`` excludes them.
    """
    ranking = "lowest_defined_percent" if skip_undefined else "lowest_percent"
    return ranked_errors(errors, ranking, k, by)


def extreme_errors(
    errors: DataFrame, k: int = TOP_ROWS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute all five ``RANKINGS`` per group in one scan, identified by ``list_name``."""

    def build_entry(name: str, spec: Ranking) -> Column:
        error = col(spec.error)
        return struct(
            lit(name).alias("list_name"),
            (error.isNotNull() | lit(not spec.skip_undefined)).alias("takes_part"),
            (error.isNull() == spec.descending).alias("comes_late"),
            (-error if spec.descending else error).alias("sort_key"),
        )

    entries = inline(
        array(*(build_entry(name, spec) for name, spec in RANKINGS.items()))
    )
    tie_breakers = [name for name in _TIE_BREAKERS if name not in by]
    candidates = errors.select("*", entries).filter("takes_part")
    top_k = top_rows(
        candidates, ["comes_late", "sort_key", *tie_breakers], k, [*by, "list_name"]
    )
    return top_k.select(
        *by, "list_name", "position", *tie_breakers, "absErr", "percentErr"
    )


def prefilter_top_k_candidates(
    errors: DataFrame, by: Sequence[str], k: int = TOP_ROWS
) -> DataFrame:
    """Drop rows that cannot be in their group's top ``k`` for any of the ``RANKINGS``.

    Ranking a large group would sort all its rows. Instead, rows are hashed into buckets, and the
    ``k``-th smallest per-bucket minimum sort key is a threshold that at least ``k`` rows meet.
    Other rows are kept only if their error is null or their group is too small to have a threshold.
    """
    min_exprs = []
    threshold_exprs = []
    predicates = []
    for name, spec in RANKINGS.items():
        # Negate the error for descending rankings so the lowest value always ranks first.
        sort_key = -col(spec.error) if spec.descending else col(spec.error)
        min_exprs.append(F.min(sort_key).alias(name))
        threshold_exprs.append(get(sort_array(collect_list(name)), k - 1).alias(name))
        predicates.append(coalesce(sort_key <= col(name), lit(True)))

    bucket = hash_randint(_BUCKETS_PER_RANK * k, 0, "absErr", "percentErr")
    thresholds = (
        errors.groupBy(*by, bucket).agg(*min_exprs).groupBy(*by).agg(*threshold_exprs)
    )
    with_thresholds = skew_join(
        errors, materialize(thresholds, "error-bars"), by, "left"
    )
    return with_thresholds.filter(reduce(operator.or_, predicates)).select(
        errors.columns
    )


def _residual(label: str, prediction: str) -> Column:
    return col(label) - col(prediction)
