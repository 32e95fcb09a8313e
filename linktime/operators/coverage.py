"""Reports on per-link data coverage and on data excluded from the training table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from linktime.functions.clock import WINDOW_SECONDS, Duration, window_index

# Links with more samples than this qualify for a dedicated model.
WELL_SAMPLED_THRESHOLD = 1000

_COUNT_COLUMNS = ["traversal_count", "untimed_count", "window_count"]


def link_counts(
    traversals: DataFrame, duration: Duration = WINDOW_SECONDS
) -> DataFrame:
    """Count each link's traversals, traversals without a finite leave time, and windows."""
    window = col("window")
    return (
        traversals.groupBy(
            "link_id", window_index("leave_time", duration).alias("window")
        )
        .count()
        .groupBy("link_id")
        .agg(
            F.sum("count").alias("traversal_count"),
            F.sum(when(window.isNull(), col("count")).otherwise(0)).alias(
                "untimed_count"
            ),
            count(window).alias("window_count"),
        )
    )


def well_sampled_links(
    traversals: DataFrame,
    threshold: int = WELL_SAMPLED_THRESHOLD,
    duration: Duration = WINDOW_SECONDS,
) -> DataFrame:
    """Flag whether each link's traversal count and window count exceed ``threshold``."""
    return link_counts(traversals, duration).select(
        "link_id",
        "traversal_count",
        "window_count",
        (col("traversal_count") > threshold).alias("by_traversals"),
        (col("window_count") > threshold).alias("by_windows"),
    )


def listed_link_coverage(
    parsed_lines: DataFrame,
    traversals: DataFrame,
    metadata: DataFrame,
    duration: Duration = WINDOW_SECONDS,
) -> DataFrame:
    """Report traversal and metadata coverage for each distinct link in a parsed link list."""
    listed_links = (
        parsed_lines.dropna(subset="link_id")
        .groupBy("link_id")
        .agg(count("*").alias("list_lines"))
    )
    return (
        listed_links.join(link_counts(traversals, duration), "link_id", "left")
        .join(_known(metadata), "link_id", "left")
        .na.fill(0, _COUNT_COLUMNS)
        .na.fill(False, ["has_metadata"])
        .drop("untimed_count")
    )


def join_coverage_report(
    traversals: DataFrame, metadata: DataFrame, duration: Duration = WINDOW_SECONDS
) -> DataFrame:
    """Report the join status and ``training_rows`` count for each link in either table.

    ``status`` is ``matched``, ``no_metadata`` or ``no_traffic``.
    """
    status = (
        when(col("has_metadata").isNull(), "no_metadata")
        .when(col("traversal_count").isNull(), "no_traffic")
        .otherwise("matched")
    )
    training_row_count = when(
        col("status") == "matched", col("window_count")
    ).otherwise(0)
    return (
        link_counts(traversals, duration)
        .join(_known(metadata), "link_id", "full")
        .select("link_id", status.alias("status"), *_COUNT_COLUMNS)
        .na.fill(0, _COUNT_COLUMNS)
        .withColumn("training_rows", training_row_count)
    )


def _known(metadata: DataFrame) -> DataFrame:
    return metadata.select("link_id", lit(True).alias("has_metadata"))
