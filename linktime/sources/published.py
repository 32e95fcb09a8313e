"""Versioned Parquet tables published by full overwrite.

A table directory holds exactly one complete version, so any Parquet reader can use it. Each new
version is staged in a hidden sibling directory and promoted by renaming. A failed write leaves the
previous version in place. Replaced versions are archived in the hidden directory and must be
cleaned up by the table owner.
"""

import logging
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from linktime.sources import files
from linktime.sources.tables import write_parquet

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"


def publish(
    df: DataFrame,
    table_dir: str,
    *,
    replace: bool = False,
    settings: Mapping | None = None,
) -> DataFrame:
    """Publish a new table version, record ``settings`` in its manifest, and read it back.

    Raise ``FileExistsError`` if ``table_dir`` already contains data, unless ``replace`` is set.
    """
    spark = df.sparkSession
    table_dir = files.qualify_path(spark, table_dir)
    if not replace and files.child_names(spark, table_dir):
        raise FileExistsError(
            f"{table_dir} holds an earlier output; ask for it to be replaced"
        )

    staging_dir = files.join(_version_folder(table_dir, "drafts"), uuid.uuid4().hex)
    observation = Observation()
    write_parquet(df.observe(observation, count("*").alias("rows")), staging_dir)
    manifest = {"rows": observation.get["rows"], "settings": settings}
    files.create_json(spark, files.join(staging_dir, MANIFEST), manifest)
    _promote_staged_version(spark, staging_dir, table_dir)
    log.info("published %d rows in %s", manifest["rows"], table_dir)
    return spark.read.schema(df.schema).parquet(table_dir)


def read_published(
    spark: SparkSession, table_dir: str, settings: Mapping | None = None
) -> DataFrame | None:
    """Read the current version of a published table.

    Return None if it is missing or unreadable, or if its row count or the given ``settings`` do
    not match the manifest. If a writer crashed between archiving the old version and promoting the
    new one, fall back to the latest archived version.
    """
    path = files.qualify_path(spark, table_dir)
    if not files.exists(spark, path):
        path = max(list_archived_versions(spark, path), default=path)
    if not files.exists(spark, files.join(path, MANIFEST)):
        return None
    manifest = files.read_json(spark, files.join(path, MANIFEST))
    if settings is not None and manifest["settings"] != settings:
        return None
    try:
        published_df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return published_df if published_df.count() == manifest["rows"] else None


def list_archived_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Return the paths of a table's archived versions, oldest first."""
    archive_dir = _version_folder(files.qualify_path(spark, table_dir), "retired")
    return [
        files.join(archive_dir, name) for name in files.child_names(spark, archive_dir)
    ]


def _promote_staged_version(
    spark: SparkSession, staging_dir: str, table_dir: str
) -> None:
    if not files.exists(spark, table_dir):
        files.rename(spark, staging_dir, table_dir)
        return
    version = 1 + max(
        map(int, files.child_names(spark, _version_folder(table_dir, "retired"))),
        default=0,
    )
    archive_path = files.join(_version_folder(table_dir, "retired"), f"{version:06d}")
    files.rename(spark, table_dir, archive_path)
    try:
        files.rename(spark, staging_dir, table_dir)
    except Exception:
        files.rename(spark, archive_path, table_dir)
        raise


def _version_folder(table_dir: str, subdir: str) -> str:
    parent_dir, _, table_name = table_dir.rpartition("/")
    return files.join(parent_dir, f"_{table_name}-editions", subdir)
