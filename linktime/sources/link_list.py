"""Read and write manually maintained link lists, with one link ID per line."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, translate

log = logging.getLogger(__name__)

# Regex patterns for the padding allowed around an ID.
SPACES = " "
WHITE_SPACE = r"\s"

_MAX_LOGGED_LINES = 10


def scan_link_id_list(
    spark: SparkSession, path: str, padding: str = WHITE_SPACE
) -> DataFrame:
    """Read a list's distinct link IDs, logging malformed lines. Raise if the file is missing."""
    parsed_df = scan_list_lines(spark, path, padding)
    warn_of_rejected_lines(parsed_df)
    return distinct_link_ids(parsed_df)


def scan_list_lines(
    spark: SparkSession, path: str, padding: str = WHITE_SPACE
) -> DataFrame:
    """Read a list with LF or CRLF line endings and parse every line with ``parse_list_lines``."""
    return parse_list_lines(
        spark.read.text(str(path), lineSep="\n").toDF("line"), padding
    )


def parse_list_lines(lines_df: DataFrame, padding: str = WHITE_SPACE) -> DataFrame:
    """Add ``link_id``, parsed from ``line`` as a signed 64-bit integer, or null if invalid."""
    id_str = regexp_extract(
        translate("line", "\r", ""), rf"\A{padding}*([+-]?[0-9]+){padding}*\z", 1
    )
    return lines_df.withColumn("link_id", id_str.try_cast("bigint"))


def distinct_link_ids(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct non-null link IDs from the parsed lines."""
    return parsed_df.select("link_id").dropna().distinct()


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the non-blank lines that could not be parsed as a link ID."""
    return parsed_df.filter(col("link_id").isNull() & col("line").rlike(r"\S")).select(
        "line"
    )


def warn_of_rejected_lines(parsed_df: DataFrame) -> None:
    """Log the number of rejected lines and a few examples to help catch typos."""
    rejected_df = rejected_lines(parsed_df)
    count = rejected_df.count()
    if count:
        examples = [row.line for row in rejected_df.take(_MAX_LOGGED_LINES)]
        log.warning(
            "%d lines of the link list name no link, such as %s", count, examples
        )


def write_link_list(df: DataFrame, path: str) -> str:
    """Write a single column of IDs or raw lines as text without a header and return the path."""
    (col_name,) = df.columns
    df.select(col(col_name).cast("string")).write.text(str(path))
    return str(path)
