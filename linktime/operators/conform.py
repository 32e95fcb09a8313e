"""Schema enforcement and null checks for input tables, whose declared schemas allow no nulls."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linktime.columns import LEVELS
from linktime.functions.numbers import null_count, quoted
from linktime.schemas import metadata_schema, require_columns, traversal_schema


def conform_link_metadata(
    metadata: DataFrame, levels: int = LEVELS, layout: str = "trainer"
) -> DataFrame:
    """Conform link metadata to the schema of the ``trainer`` or ``declared`` layout."""
    return conform_to_schema(metadata, metadata_schema(levels, layout), "link metadata")


def conform_traversals(traversals: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Conform traversals to the columns, column order and types of their declared schema."""
    return conform_to_schema(traversals, traversal_schema(levels), "traversals")


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast to ``schema``. Missing columns raise an error; failed casts become null."""
    require_columns(df, schema.names, table_name)
    types = {quoted(field.name): field.dataType.simpleString() for field in schema}
    return df.selectExpr(
        *(f"try_cast({name} AS {dtype}) {name}" for name, dtype in types.items())
    )


def count_nulls(
    df: DataFrame, schema: StructType, output_col: str = "null_count"
) -> DataFrame:
    """Add a per-row count of nulls across the schema's columns."""
    return df.withColumn(output_col, null_count(schema.names))


def rows_with_nulls(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Return rows with a null in any column, up to ``limit`` if given. NaN is not null."""
    null_rows = df.filter(null_count(df.columns) > 0)
    return null_rows if limit is None else null_rows.limit(limit)
