"""Intermediate tables in the cluster's shared scratch directory.

Jobs truncate their lineage by writing Parquet under ``spark.checkpoint.dir``. These tables survive
executor loss, support column pruning and give the planner accurate size statistics, whereas the
size estimates that a checkpoint inherits compound with every loop iteration.
"""

import json
import tempfile
import threading
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, to_json

from linktime.sources import files
from linktime.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PROCESS_FOLDER = f"linktime-{uuid.uuid4().hex}"
_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, also the default for MLlib checkpoints.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _shared_folder_lock:
        if not sc.getCheckpointDir():
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="linktime-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this process's scratch directory."""
    return files.join(
        shared_folder(spark), _PROCESS_FOLDER, f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str, **options: object) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    return write_table(df, new_folder(df.sparkSession, prefix), **options)


def discard_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    files.remove_temp_folder(spark, files.join(shared_folder(spark), _PROCESS_FOLDER))


class WorkFolder:
    """A temporary directory for an iterative job's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._path = new_folder(spark, prefix)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        files.remove_temp_folder(self._spark, self._path)

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back. The result is valid until the context exits."""
        return write_table(df, files.join(self._path, uuid.uuid4().hex))

    def save_and_measure(
        self, df: DataFrame, agg_expr: Column
    ) -> tuple[DataFrame, Any]:
        """Like ``save``, but also compute a numeric or array aggregate in the same pass."""
        observation = Observation()
        json_col = to_json(array(agg_expr)).alias("value")
        saved_df = self.save(df.observe(observation, json_col))
        return saved_df, json.loads(observation.get["value"])[0]

    def save_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``save``, but also count the rows in the same pass."""
        return self.save_and_measure(df, count("*"))
