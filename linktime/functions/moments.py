"""Aggregates that give exact results for constant input.

Merging partial variances introduces floating-point error, so constant input can have a tiny nonzero
variance that is unstable as a divisor. Comparing the min and max detects constant input reliably.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, sqrt, try_divide, var_pop, when


def varies(value: str | Column) -> Column:
    """Return whether the group's non-null values differ; null if it has none."""
    return F.min(value) < F.max(value)


def variance(value: str | Column) -> Column:
    """Return the population variance, which is exactly 0 for constant input."""
    return when(~varies(value), 0.0).otherwise(var_pop(value))


def correlation(x: str | Column, y: str | Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    The columns must be null on the same rows.
    """
    return try_divide(covar_pop(x, y), sqrt(variance(x)) * sqrt(variance(y)))
