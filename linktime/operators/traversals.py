"""Filter traversals and select the columns needed for training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from linktime.columns import LABEL, LEVELS, traffic_columns
from linktime.functions.clock import event_time
from linktime.functions.numbers import is_finite, is_positive
from linktime.operators.skew import skew_join


def event_time_from_seconds(
    traversals: DataFrame, time_col: str = "leave_time"
) -> DataFrame:
    """Add the event time ``ts``. Defaults to the leave time, when the travel time becomes known."""
    return traversals.withColumn("ts", event_time(time_col))


def project_traversals(traversals: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Select the link, traffic columns, leave time and travel time, and add the event time."""
    projected_df = traversals.select(
        "link_id", *traffic_columns(levels), "leave_time", LABEL
    )
    return event_time_from_seconds(projected_df)


def filter_finite_times(traversals: DataFrame) -> DataFrame:
    """Keep traversals with a finite leave time and a finite travel time."""
    return traversals.filter(is_finite("leave_time", LABEL))


def filter_positive_travel_times(traversals: DataFrame) -> DataFrame:
    """Keep traversals with a finite leave time and a positive travel time."""
    return traversals.filter(is_finite("leave_time") & is_positive(LABEL))


def filter_link(df: DataFrame, link_id: int | None) -> DataFrame:
    """Keep the rows of one link. The predicate is pushed down to the Parquet scan."""
    return df.filter(col("link_id") == lit(link_id))


def restrict_to_links(df: DataFrame, links: DataFrame) -> DataFrame:
    """Keep rows whose link is in ``links``. Duplicates in ``links`` do not duplicate output rows."""
    return skew_join(df, links.select("link_id").distinct(), ["link_id"], "left_semi")


def busiest_link(traversals: DataFrame, among: DataFrame | None = None) -> int | None:
    """Return the link id with the most traversals (lowest id on ties), or None if there are no links.

    If ``among`` is given, only its links are considered, including those with no traversals.
    """
    counts = traversals.groupBy("link_id").count()
    if among is not None:
        counts = among.select("link_id").join(counts, "link_id", "left")
    busiest = counts.orderBy(desc_nulls_last("count"), "link_id").first()
    return busiest.link_id if busiest else None
