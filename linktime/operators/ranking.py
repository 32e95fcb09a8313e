"""Select the top-k rows of a table, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based ``position``.

    Each task emits only its local top ``k`` rows per group, so large groups are never fully shuffled.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
