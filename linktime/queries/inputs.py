"""Queries that read, validate and filter traversals, link metadata and the link list."""

from pyspark.sql import DataFrame, SparkSession

from linktime import columns, schemas
from linktime.columns import (
    DIRECTIONS,
    LEVELS,
    NODE_DEGREE_COLUMNS,
    LINK_ATTRIBUTE_COLUMNS,
)
from linktime.functions.numbers import double_array
from linktime.operators import conform, coverage, metadata, traversals
from linktime.plans import publishing
from linktime.queries import sql
from linktime.sources import link_list
from linktime.sources.scratch import new_folder
from linktime.sources.tables import DataFolder

_EVENT_TIME = """
    CASE WHEN isfinite(leave_time) THEN make_timestamptz(trunc(leave_time * 1e6)::BIGINT) END AS ts
"""
_LINK_COUNTS = """(
    SELECT link_id, count(*) AS traversal_count,
           count(*) FILTER (isfinite(leave_time) IS NOT TRUE) AS untimed_count,
           count(DISTINCT floor(leave_time / 100)) FILTER (isfinite(leave_time)) AS window_count
    FROM traversals GROUP BY link_id
)"""


def _nulls(names: list[str]) -> str:
    return f"list_sum([{', '.join(f'({name} IS NULL)::INT' for name in names)}])::INT"


def write_link_list_file(data: DataFolder) -> str:
    """Write the link list as a text input file for the jobs and return its path."""
    return link_list.write_link_list(
        data.link_list, new_folder(data.spark, "link-list")
    )


def scan_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the traversals with the source file's schema."""
    return DataFolder(spark, data_dir).traversals


SCAN_TRAVERSALS_SQL = "SELECT * FROM traversals"


def scan_link_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the link metadata with the source file's schema."""
    return DataFolder(spark, data_dir).link_metadata


SCAN_LINK_METADATA_SQL = "SELECT * FROM link_metadata"


def scan_link_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct link IDs from the link list text file."""
    path = write_link_list_file(DataFolder(spark, data_dir))
    return link_list.scan_link_id_list(spark, path, link_list.SPACES)


SCAN_LINK_ID_LIST_SQL = f"SELECT DISTINCT link_id FROM {sql.LISTED_LINES}"


def conform_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform traversals to the declared schema and count the nulls in each row."""
    conformed_df = conform.conform_traversals(DataFolder(spark, data_dir).traversals)
    downstream_cols, upstream_cols = (
        columns.vehicle_columns(direction) for direction in DIRECTIONS
    )
    return conform.count_nulls(conformed_df, schemas.traversal_schema()).select(
        *(
            name
            for name in conformed_df.columns
            if name not in downstream_cols + upstream_cols
        ),
        double_array(downstream_cols).alias("out_link_stats"),
        double_array(upstream_cols).alias("in_link_stats"),
        "null_count",
    )


CONFORM_TRAVERSALS_SQL = f"""
    SELECT link_id, vehicle_id, travel_time, enter_time, leave_time, vehicles_on_road,
           {sql.doubles(columns.vehicle_columns("OutLinks"))} AS out_link_stats,
           {sql.doubles(columns.vehicle_columns("InLinks"))} AS in_link_stats,
           {_nulls(schemas.traversal_schema().names)} AS null_count
    FROM traversals
"""


def conform_link_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform link metadata to the declared schema and count nulls per row for both layouts."""
    df = conform.conform_link_metadata(DataFolder(spark, data_dir).link_metadata)
    for layout in schemas.METADATA_LAYOUTS:
        df = conform.count_nulls(
            df, schemas.metadata_schema(layout=layout), f"{layout}_nulls"
        )
    downstream_cols, upstream_cols = (
        schemas.metadata_level_columns(direction, LEVELS, "declared")
        for direction in DIRECTIONS
    )
    return df.select(
        "link_id",
        *LINK_ATTRIBUTE_COLUMNS,
        *NODE_DEGREE_COLUMNS,
        double_array(downstream_cols).alias("out_link_stats"),
        double_array(upstream_cols).alias("in_link_stats"),
        "declared_nulls",
        "trainer_nulls",
    )


CONFORM_LINK_METADATA_SQL = f"""
    SELECT link_id, {", ".join(LINK_ATTRIBUTE_COLUMNS + NODE_DEGREE_COLUMNS)},
           {sql.doubles(schemas.metadata_level_columns("OutLinks", LEVELS, "declared"))}
               AS out_link_stats,
           {sql.doubles(schemas.metadata_level_columns("InLinks", LEVELS, "declared"))}
               AS in_link_stats,
           {_nulls(schemas.metadata_schema(layout="declared").names)} AS declared_nulls,
           {_nulls(schemas.metadata_schema(layout="trainer").names)} AS trainer_nulls
    FROM link_metadata
"""


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traversals with a null in any column."""
    return conform.rows_with_nulls(DataFolder(spark, data_dir).traversals)


ROWS_WITH_NULLS_SQL = f"""
    SELECT * FROM traversals WHERE {_nulls(schemas.traversal_schema().names)} > 0
"""


def event_time_from_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event timestamp ``ts``, derived from each traversal's leave time."""
    return traversals.event_time_from_seconds(DataFolder(spark, data_dir).traversals)


EVENT_TIME_FROM_SECONDS_SQL = f"SELECT *, {_EVENT_TIME} FROM traversals"


def project_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the traversal columns required for training."""
    return traversals.project_traversals(DataFolder(spark, data_dir).traversals)


PROJECT_TRAVERSALS_SQL = f"""
    SELECT link_id, {", ".join(columns.traffic_columns())}, leave_time, travel_time, {_EVENT_TIME}
    FROM traversals
"""


def filter_link(
    spark: SparkSession, data_dir: str, link_id: int | None = None
) -> DataFrame:
    """Filter traversals to a single link, defaulting to the busiest."""
    traversals_df = DataFolder(spark, data_dir).traversals
    target_link_id = (
        traversals.busiest_link(traversals_df) if link_id is None else link_id
    )
    return traversals.filter_link(traversals_df, target_link_id)


FILTER_LINK_SQL = f"SELECT * FROM traversals WHERE link_id = {sql.BUSIEST_LINK}"


def restrict_to_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter traversals to the links in the link list."""
    data = DataFolder(spark, data_dir)
    links_df = link_list.distinct_link_ids(
        link_list.parse_list_lines(data.link_list, link_list.SPACES)
    )
    return traversals.restrict_to_links(data.traversals, links_df)


RESTRICT_TO_LINKS_SQL = f"SELECT * FROM traversals WHERE link_id IN {sql.LISTED_LINES}"


def extract_listed_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter traversals to the listed links and select the columns required for training."""
    return traversals.project_traversals(restrict_to_links(spark, data_dir))


EXTRACT_LISTED_TRAVERSALS_SQL = (
    f"{PROJECT_TRAVERSALS_SQL} WHERE link_id IN {sql.LISTED_LINES}"
)


def flow_capacity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the downstream-to-upstream flow capacity ratio per link and level."""
    ratios_df = metadata.flow_capacity_ratios(DataFolder(spark, data_dir).link_metadata)
    return ratios_df.select("link_id", *columns.ratio_columns())


FLOW_CAPACITY_RATIOS_SQL = f"SELECT link_id, {sql.RATIOS} FROM link_metadata"


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare link metadata for training by adding ratios and filling nulls and NaNs with 0."""
    metadata_df = metadata.flow_capacity_ratios(
        DataFolder(spark, data_dir).link_metadata
    )
    return metadata.fill_numeric_nulls(metadata_df, exclude=["link_id"])


FILL_NUMERIC_NULLS_SQL = f"SELECT * FROM {sql.FILLED_METADATA}"


def audit_neighbourhood_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or inconsistent neighbourhood statistics."""
    return metadata.audit_neighbourhood_stats(DataFolder(spark, data_dir).link_metadata)


AUDIT_NEIGHBOURHOOD_STATS_SQL = rf"""
    WITH cells AS (
        SELECT link_id, {sql.nan_to_null("value")} AS value,
               regexp_extract(name, 'L(\d)_(Total|Min|Max|Median|Avg|Std)(\w+)_(\w+)',
                              ['level', 'stat', 'measure', 'direction']) AS part
        FROM link_metadata UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^L\d_')))
    ), found AS (
        SELECT link_id, part.direction, part.level::INT AS level, part.measure,
               CASE WHEN max(value) FILTER (part.stat = 'Total') = 0 AND count(value) = 1
                    THEN 'empty'
                    WHEN count(value) < 6 THEN 'missing'
                    WHEN max(value) FILTER (part.stat = 'Std') < 0
                      OR min(value) FILTER (part.stat IN ('Median', 'Avg'))
                         < max(value) FILTER (part.stat = 'Min') - 1e-6
                      OR max(value) FILTER (part.stat IN ('Median', 'Avg'))
                         > max(value) FILTER (part.stat = 'Max') + 1e-6
                    THEN 'inconsistent' END AS finding
        FROM cells GROUP BY 1, 2, 3, 4
    )
    SELECT * FROM found WHERE finding IS NOT NULL
"""


def listed_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data coverage for each listed link and log lines without a valid link ID."""
    data = DataFolder(spark, data_dir)
    lines_df = link_list.scan_list_lines(
        spark, write_link_list_file(data), link_list.SPACES
    )
    link_list.warn_of_rejected_lines(lines_df)
    return coverage.listed_link_coverage(lines_df, data.traversals, data.link_metadata)


LISTED_LINK_COVERAGE_SQL = f"""
    SELECT link_id, list_lines, coalesce(traversal_count, 0) AS traversal_count,
           coalesce(window_count, 0) AS window_count,
           link_id IN (SELECT link_id FROM link_metadata) AS has_metadata
    FROM (SELECT link_id, count(*) AS list_lines FROM {sql.LISTED_LINES} GROUP BY link_id)
    LEFT JOIN {_LINK_COUNTS} USING (link_id)
"""


def well_sampled_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag links with enough data for a per-link model and export those as a text list."""
    df = DataFolder(spark, data_dir).traversals
    return publishing.export_well_sampled_links(
        df, new_folder(spark, "well-sampled-links")
    )


WELL_SAMPLED_LINKS_SQL = f"""
    SELECT link_id, traversal_count, window_count,
           traversal_count > 1000 AS by_traversals, window_count > 1000 AS by_windows
    FROM {_LINK_COUNTS}
"""


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data dropped from training: untimed rows and links without metadata or traffic."""
    data = DataFolder(spark, data_dir)
    return coverage.join_coverage_report(data.traversals, data.link_metadata)


JOIN_COVERAGE_REPORT_SQL = f"""
    SELECT link_id,
           CASE WHEN m.link_id IS NULL THEN 'no_metadata' WHEN t.link_id IS NULL THEN 'no_traffic'
                ELSE 'matched' END AS status,
           coalesce(traversal_count, 0) AS traversal_count,
           coalesce(untimed_count, 0) AS untimed_count,
           coalesce(window_count, 0) AS window_count,
           CASE WHEN status = 'matched' THEN window_count ELSE 0 END AS training_rows
    FROM {_LINK_COUNTS} t FULL JOIN link_metadata m USING (link_id)
"""
