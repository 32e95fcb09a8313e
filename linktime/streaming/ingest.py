"""Streaming ingestion of traversals, with deduplication and a quarantine for invalid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from linktime.columns import LABEL, LEVELS
from linktime.functions.clock import DAY, hour_index, window_index
from linktime.functions.numbers import is_finite, null_count, row_hash
from linktime.operators.ranking import top_rows
from linktime.operators.trips import CROSSING_KEY
from linktime.parallel import run_in_parallel
from linktime.schemas import traversal_schema
from linktime.sources.scratch import WorkFolder
from linktime.sources.versioned import Delivery, VersionedTable
from linktime.streaming.live_table import LiveTable

# Maximum difference, in seconds, between the travel time and leave_time - enter_time.
CLOCK_TOLERANCE = 0.001

OK = "ok"

_FINGERPRINT = ["row_hash", "crossing_hash"]
_RECEIVED_COUNT_KEY = ["link_id", "status"]


def traversal_status(levels: int = LEVELS) -> Column:
    """Return the first matching status: ``has_null``, ``bad_time``, ``time_mismatch`` or ``ok``."""
    time_diff = F.abs(col(LABEL) - (col("leave_time") - col("enter_time")))
    return (
        when(null_count(traversal_schema(levels).names) > 0, "has_null")
        .when(
            ~is_finite(LABEL, "enter_time", "leave_time") | (col(LABEL) < 0), "bad_time"
        )
        .when(time_diff > CLOCK_TOLERANCE, "time_mismatch")
        .otherwise(OK)
    )


class TraversalIngest(LiveTable):
    """Appends valid traversals to the accepted table and invalid ones to a quarantine table.

    Duplicates are detected by a 128-bit row fingerprint. A duplicate can arrive arbitrarily late,
    but has the same leave time as the original. Deduplication therefore scans only the partitions
    that the batch touches, and only their fingerprint columns.
    """

    def __init__(self, spark: SparkSession, folder: str, levels: int = LEVELS):
        schema = traversal_schema(levels)
        super().__init__(spark, folder, schema, schema.names)
        self._levels = levels
        storage_ddl = f"{schema.toDDL()}, row_hash bigint, crossing_hash bigint"
        self._accepted = self._table("accepted", storage_ddl, hour_index("leave_time"))
        self._quarantine = self._table(
            "quarantine",
            f"{storage_ddl}, status string",
            window_index("leave_time", DAY),
        )
        self._receipts = self._table(
            "receipts",
            "link_id bigint, status string, received_count bigint",
            lit(0),
            _sum_received_counts,
        )

    def apply(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        """Append new rows and update the received counts, which include duplicates."""
        tagged_df = batch_df.withColumns(
            {
                "status": traversal_status(self._levels),
                "row_hash": row_hash(self.inputs),
                "crossing_hash": row_hash(CROSSING_KEY),
            }
        )

        def append_new_rows(table: VersionedTable, condition: Column) -> None:
            existing_df = table.read(
                table.partitions_of(received_df.filter(condition))
            ).select(_FINGERPRINT)
            deduped_df = top_rows(
                tagged_df.filter(condition), ["link_id"], 1, by=_FINGERPRINT
            )
            table.commit(
                deduped_df.join(existing_df, _FINGERPRINT, "left_anti"), batch_id
            )

        with WorkFolder(self.spark, "ingest") as work_dir:
            received_df = work_dir.save(
                tagged_df.select(*_RECEIVED_COUNT_KEY, "leave_time")
            )
            counts_df = _sum_received_counts(
                received_df.withColumn("received_count", lit(1))
            )
            run_in_parallel(
                self.spark,
                lambda: append_new_rows(self._accepted, col("status") == OK),
                lambda: append_new_rows(self._quarantine, col("status") != OK),
                lambda: self._receipts.commit(counts_df, batch_id),
            )

    def accepted(self) -> DataFrame:
        """Return the deduplicated valid traversals."""
        return self._accepted.read().drop(*_FINGERPRINT)

    def quarantined(self) -> DataFrame:
        """Return the deduplicated invalid traversals with their ``status``."""
        return self._quarantine.read().drop(*_FINGERPRINT)

    def read(self) -> DataFrame:
        """Return received (including duplicates) and stored row counts per link and status."""
        accepted_df = self.accepted().select("link_id", lit(OK).alias("status"))
        stored_df = accepted_df.union(self.quarantined().select(_RECEIVED_COUNT_KEY))
        counts_df = stored_df.groupBy(_RECEIVED_COUNT_KEY).agg(
            count("*").alias("stored_count")
        )
        return self._receipts.read().join(counts_df, _RECEIVED_COUNT_KEY)


def _sum_received_counts(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(_RECEIVED_COUNT_KEY).agg(
        F.sum("received_count").alias("received_count")
    )
