"""Jobs that publish tables for downstream jobs and teams. Each returns its computed DataFrame."""

from pyspark.sql import DataFrame

from linktime.columns import LEVELS
from linktime.network.attributes import rebuild_link_metadata
from linktime.operators.congestion import travel_time_lookup_table
from linktime.operators.coverage import WELL_SAMPLED_THRESHOLD, well_sampled_links
from linktime.operators.hourly import hourly_stats_from_traversals
from linktime.sources import files
from linktime.sources.hourly_csv import write_hourly_csv
from linktime.sources.link_list import write_link_list
from linktime.sources.published import publish
from linktime.sources.scratch import materialize
from linktime.sources.tables import write_table

LOOKUP_TABLE = "travel_time_lookup"


def publish_lookup_table(
    traversals: DataFrame, metadata: DataFrame, output: str
) -> DataFrame:
    """Publish hourly travel times for route planners under ``output``, replacing any old table."""
    table = travel_time_lookup_table(traversals, metadata)
    return publish(table, files.join(output, LOOKUP_TABLE), replace=True)


def export_well_sampled_links(
    traversals: DataFrame, path: str, more_than: int = WELL_SAMPLED_THRESHOLD
) -> DataFrame:
    """Write the list of links with enough traversals for the per-link job, and return all links."""
    links = materialize(well_sampled_links(traversals, more_than), "link-counts")
    write_link_list(links.filter("by_traversals").select("link_id"), path)
    return links


def export_hourly_stats(
    traversals: DataFrame, metadata: DataFrame, path: str
) -> DataFrame:
    """Write the traversals' hourly statistics as gzip CSV for the hourly job."""
    stats = materialize(
        hourly_stats_from_traversals(traversals, metadata), "hourly-stats"
    )
    write_hourly_csv(stats, path)
    return stats


def export_rebuilt_metadata(
    link_nodes: DataFrame, metadata: DataFrame, path: str, levels: int = LEVELS
) -> DataFrame:
    """Rebuild link metadata from the road network and write it in the training input schema."""
    return write_table(rebuild_link_metadata(link_nodes, metadata, levels), path)
