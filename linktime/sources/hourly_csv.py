"""Read and write hourly link statistics as gzipped CSV with a header."""

from pyspark.sql import DataFrame, SparkSession

from linktime.columns import HOURLY_FEATURES, HOURLY_LABEL
from linktime.schemas import require_columns

# RFC 4180 quoting. Whitespace is preserved because 'AVG ' must not match the statistic 'AVG'.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_hourly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory, with all columns as strings and empty fields as null.

    Gzip is not splittable (one task per file), so large inputs should be spread over many files.
    """
    df = spark.read.options(**_DIALECT, multiLine=True).csv(str(path))
    require_columns(df, ["link", "stat", *HOURLY_FEATURES, HOURLY_LABEL], str(path))
    return df


def write_hourly_csv(df: DataFrame, path: str) -> str:
    """Write one gzipped CSV file per partition to a new directory and return its path."""
    df.write.options(**_DIALECT, compression="gzip").csv(str(path))
    return str(path)
