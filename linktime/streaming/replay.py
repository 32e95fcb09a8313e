"""Replay a historical table into a live table in multiple batches, as in a backfill."""

import math

from pyspark.sql import DataFrame

from linktime.functions.draws import hash_randint
from linktime.settings import get_parallelism
from linktime.sources.scratch import new_folder
from linktime.sources.tables import write_parquet
from linktime.sources.versioned import Delivery
from linktime.streaming.live_table import LiveTable

BATCHES = 3

_MIN_FILE_ROWS = 10_000


def replay_as_stream(table: LiveTable, path: str, batches: int = BATCHES) -> DataFrame:
    """Stream the entire Parquet table at ``path`` and return the stored result.

    A table with enough files for every batch, as any large table has, is read in place.
    """
    df = table.spark.read.parquet(str(path))
    if len(df.inputFiles()) < max(2, batches):
        path = _split_into_files(df.select(table.inputs), batches)
        df = table.spark.read.schema(table.source_schema).parquet(path)
    files_per_batch = math.ceil(len(df.inputFiles()) / batches)
    table.follow(path, files_per_batch).awaitTermination()
    return table.read()


def replay_as_unordered_batches(
    table: LiveTable, path: str, batches: int = BATCHES
) -> DataFrame:
    """Split the table at ``path`` into batches by row hash, apply each, and return the result.

    The split ignores event time, so every batch after the first is full of late-arriving rows.
    """
    df = (
        table.spark.read.schema(table.source_schema)
        .parquet(str(path))
        .select(table.inputs)
    )
    bucket = hash_randint(batches, 0, *table.inputs)
    for batch_number in range(batches):
        table.apply(
            df.filter(bucket == batch_number),
            Delivery(f"{path} in {batches} parts", batch_number),
        )
    return table.read()


def _split_into_files(df: DataFrame, batches: int) -> str:
    """Write the rows, in order, to enough files for each batch to use all cores."""
    spark = df.sparkSession
    batch_size = math.ceil(df.count() / batches)
    files_per_batch = min(get_parallelism(spark), max(1, batch_size // _MIN_FILE_ROWS))
    folder = new_folder(spark, "replay")
    write_parquet(df, folder, maxRecordsPerFile=math.ceil(batch_size / files_per_batch))
    return folder
