"""Track the current state of each link."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from linktime.columns import LABEL
from linktime.operators.traversals import filter_finite_times
from linktime.schemas import traversal_schema
from linktime.sources.versioned import Delivery
from linktime.streaming.live_table import LiveTable

_STATE_COLUMNS = ("leave_time", LABEL, "vehicles_on_road")


class LiveLinkState(LiveTable):
    """Tracks each link's most recent crossing. Spark's state store holds one row per link."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, traversal_schema(), ["link_id", *_STATE_COLUMNS]
        )
        state_ddl = ", ".join(f"{name} double" for name in _STATE_COLUMNS)
        storage_ddl = f"link_id bigint, traversal_count bigint, {state_ddl}"
        self._links = self._keyed("links", storage_ddl, lit(0), ["link_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Count rows per link and keep the latest, breaking ties by the largest values."""
        return (
            filter_finite_times(stream_df)
            .groupBy("link_id")
            .agg(
                count("*").alias("traversal_count"),
                F.max(struct(*_STATE_COLUMNS)).alias("latest"),
            )
            .select("link_id", "traversal_count", "latest.*")
        )

    def apply(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        """Upsert the links whose state has changed."""
        self._links.revise(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return one row for each link that has a crossing with finite times."""
        return self._links.read()
