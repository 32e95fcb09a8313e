"""Validation and cleaning expressions for doubles that may be null, NaN or infinite.

Functions that take multiple columns build a single SQL expression. With hundreds of columns this is
much faster than a JVM call for every node of the expression tree.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nanvl


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    return _all_columns_satisfy(
        "{0} IS NOT NULL AND abs(double({0})) < double('Infinity')", columns
    )


def is_positive(*columns: str) -> Column:
    """Check that all columns are finite and greater than zero. The result is never null."""
    return _all_columns_satisfy(
        "{0} IS NOT NULL AND {0} > 0 AND {0} < double('Infinity')", columns
    )


def zero_if_missing(value: Column) -> Column:
    """Replace null and NaN with 0. Infinite values are preserved."""
    return coalesce(nanvl(value, lit(0.0)), lit(0.0))


def double_array(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles, preserving null positions."""
    return expr(f"CAST(array({', '.join(map(quoted, columns))}) AS array<double>)")


def select_array_elements(
    array_col: str, names: Sequence[str], selected: Iterable[str]
) -> Column:
    """Return the ``selected`` elements of an array column whose positions match ``names``."""
    positions = {name: position for position, name in enumerate(names)}
    return expr(
        f"array({', '.join(f'{quoted(array_col)}[{positions[name]}]' for name in selected)})"
    )


def null_count(columns: Iterable[str]) -> Column:
    """Count the null columns in each row. NaN does not count as null."""
    return expr(
        _join_balanced("+", [f"int({quoted(name)} IS NULL)" for name in columns])
    )


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns. Unlike Spark's built-in, it reflects null positions."""
    hash_args = ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in columns)
    return expr(f"xxhash64({hash_args})")


def _all_columns_satisfy(predicate: str, columns: Iterable[str]) -> Column:
    return expr(
        _join_balanced("AND", [predicate.format(quoted(name)) for name in columns])
    )


def _join_balanced(operator: str, terms: list[str]) -> str:
    """Join terms as a balanced tree; a chain of hundreds would overflow the analyser's stack."""
    if len(terms) <= 2:
        return f" {operator} ".join(terms)
    middle = len(terms) // 2
    left = _join_balanced(operator, terms[:middle])
    right = _join_balanced(operator, terms[middle:])
    return f"({left}) {operator} ({right})"
