"""Helpers for comparing results, ignoring row order and floating-point noise."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "traversals",
    "link_metadata",
    "link_nodes",
    "link_list",
    "hourly_raw",
    "hourly_typed",
    "past_predictions",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(rows_of(actual), rows_of(expected))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(rows_of(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def rows_of(data: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(data, DataFrame):
        data = data.toArrow()
    if isinstance(data, pa.Table):
        return list(zip(*(column.to_pylist() for column in data.columns), strict=True))
    return [tuple(row) for row in data]


def relative_mae(pdf: pd.DataFrame, label_col: str, prediction_col: str) -> float:
    """Return the test MAE relative to a baseline that always predicts the training mean."""
    test_pdf = pdf[pdf.is_test]
    train_mean = pdf[~pdf.is_test][label_col].mean()
    return (test_pdf[label_col] - test_pdf[prediction_col]).abs().mean() / (
        test_pdf[label_col] - train_mean
    ).abs().mean()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. Capturing ``explain`` output is not thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def shuffled_columns(plan: str) -> list[list[str]]:
    """Return the ordered input column names of each shuffle in ``get_physical_plan`` output."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", plan, re.MULTILINE
    )
    return [re.findall(r"(\w+)#\d+", columns) for columns in inputs]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        return (
            f"list<{dtype.value_type}>"
            if pa.types.is_list(dtype)
            else str(dtype).split("[")[0]
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point noise cannot change the row order."""
    exact = [repr(value) for value in row if not isinstance(value, float | list)]
    return (
        exact,
        [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
