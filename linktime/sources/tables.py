"""Parquet table readers and writers.

Each table is read with its stored schema; ``operators.conform`` handles schema validation.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linktime.columns import HOURLY_FEATURES, HOURLY_LABEL, LABEL
from linktime.schemas import prediction_log_schema, require_columns
from linktime.sources import files


def scan_traversals(spark: SparkSession, path: str) -> DataFrame:
    """Read the traversals table, with one row per vehicle crossing a link."""
    return _scan(spark, path, "link_id", LABEL, "leave_time")


def scan_link_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read link and neighbourhood attributes, with one row per link."""
    return _scan(spark, path, "link_id")


def scan_link_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the road network's edge list: one row per link, with its start and end nodes."""
    return _scan(spark, path, "link_id", "from_node", "to_node")


def scan_hourly_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read hourly link averages that are already typed and need no cleaning."""
    return _scan(spark, path, "link", *HOURLY_FEATURES, HOURLY_LABEL)


def scan_prediction_log(spark: SparkSession, path: str) -> DataFrame:
    """Read logged model predictions and the corresponding observed travel times."""
    return _scan(spark, path, *prediction_log_schema().names)


def write_parquet(
    rows: DataFrame, path: str, *partition_by: str, **options: object
) -> None:
    """Write ``rows`` as Parquet to a new directory."""
    rows.write.options(**options).parquet(
        str(path), partitionBy=list(partition_by) or None
    )


def write_table(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and read back the output."""
    write_parquet(rows, path, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small local collection, such as model coefficients.

    Uses a single partition to preserve row order, and Arrow to avoid starting Python workers.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def _scan(spark: SparkSession, path: str, *required_cols: str) -> DataFrame:
    df = spark.read.parquet(str(path))
    require_columns(df, required_cols, str(path))
    return df


@dataclass(frozen=True)
class DataFolder:
    """A data directory that stores each table as ``{name}.parquet``."""

    spark: SparkSession
    location: str

    def path(self, table_name: str) -> str:
        """Return the path of the named table."""
        return files.join(self.location, f"{table_name}.parquet")

    @cached_property
    def traversals(self) -> DataFrame:
        """See ``scan_traversals``."""
        return scan_traversals(self.spark, self.path("traversals"))

    @cached_property
    def link_metadata(self) -> DataFrame:
        """See ``scan_link_metadata``."""
        return scan_link_metadata(self.spark, self.path("link_metadata"))

    @cached_property
    def link_nodes(self) -> DataFrame:
        """See ``scan_link_nodes``."""
        return scan_link_nodes(self.spark, self.path("link_nodes"))

    @cached_property
    def link_list(self) -> DataFrame:
        """Raw lines of the manually maintained list of links that get a per-link model."""
        return _scan(self.spark, self.path("link_list"), "line")

    @cached_property
    def hourly_raw(self) -> DataFrame:
        """Raw hourly CSV export, with all columns as strings."""
        return _scan(self.spark, self.path("hourly_raw"))

    @cached_property
    def hourly_typed(self) -> DataFrame:
        """See ``scan_hourly_parquet``."""
        return scan_hourly_parquet(self.spark, self.path("hourly_typed"))

    @cached_property
    def past_predictions(self) -> DataFrame:
        """See ``scan_prediction_log``."""
        return scan_prediction_log(self.spark, self.path("past_predictions"))

    @cached_property
    def road_changes(self) -> DataFrame:
        """A planning scenario listing the links to widen or close."""
        return _scan(
            self.spark, self.path("road_changes"), "link_id", "added_lanes", "closed"
        )
