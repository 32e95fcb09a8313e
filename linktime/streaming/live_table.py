"""Base class for incrementally maintained tables.

Arbitrarily late data is accepted, so watermarks cannot be used to evict streaming state. Results
that grow over time (per window or per trip) therefore keep their state in the persisted table, and
each batch appends only the rows it changes. Spark's state store is used only for small state.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linktime.sources import files
from linktime.sources.versioned import Delivery, KeyedTable, VersionedTable

_STREAM = "stream"


class LiveTable(ABC):
    """A result stored in ``folder``, computed from the ``input_cols`` of ``source_schema``.

    The streaming checkpoint is stored in the same folder. Spark replays an incomplete batch with
    the same ID and the tables skip committed IDs, giving exactly-once results across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source_schema: StructType,
        input_cols: Sequence[str],
    ):
        self.spark = spark
        self.folder = str(folder)
        self.source_schema = source_schema
        self.inputs = list(input_cols)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        """Merge one batch of ``prepare`` output into the stored result."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    def follow(
        self,
        source_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Call ``start`` on a stream of the existing and new Parquet files in ``source_dir``."""
        reader = self.spark.readStream.schema(self.source_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self.start(reader.parquet(str(source_dir)), interval)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        Without a trigger ``interval`` such as ``"5 minutes"``, process all available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df.select(self.inputs))
            .writeStream.outputMode("update")
            .option("checkpointLocation", files.join(self.folder, "checkpoint"))
            .foreachBatch(
                lambda df, batch_number: self.apply(df, Delivery(_STREAM, batch_number))
            )
            .trigger(**trigger)
        )
        return writer.start()

    def _table(
        self,
        name: str,
        ddl: str,
        partition: Column | None,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, files.join(self.folder, name), ddl, partition, combine
        )

    def _keyed(
        self, name: str, ddl: str, partition: Column, keys: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, files.join(self.folder, name), ddl, partition, keys
        )
