"""Sessionize a stream of link crossings into trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linktime.functions.clock import hour_index
from linktime.operators import trips
from linktime.operators.trips import CROSSING_KEY, TRIP_GAP
from linktime.schemas import traversal_schema
from linktime.sources.scratch import WorkFolder
from linktime.sources.versioned import Delivery
from linktime.streaming.live_table import LiveTable

_CROSSING_DDL = "enter_time double, leave_time double, link_id bigint"
_TRIP_DDL = (
    "vehicle_id string, trip_start double, trip_end double, crossing_count bigint, "
    f"first struct<{_CROSSING_DDL}>, last struct<{_CROSSING_DDL}>"
)
_TRIP_KEY = ("vehicle_id", "trip_start", "trip_end")


class LiveTrips(LiveTable):
    """Tracks all trips, including open ones. A late crossing may extend a trip or merge two.

    New crossings are merged directly into the stored trips. Earlier crossings are retained only
    for deduplication and are never re-sorted.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = TRIP_GAP):
        super().__init__(spark, folder, traversal_schema(), CROSSING_KEY)
        self._gap = gap
        self._crossings = self._table(
            "crossings", f"vehicle_id string, {_CROSSING_DDL}", hour_index("leave_time")
        )
        self._trips = self._keyed("trips", _TRIP_DDL, hour_index("trip_end"), _TRIP_KEY)

    def apply(self, batch_df: DataFrame, batch_id: Delivery) -> None:
        """Merge previously unseen crossings into the trips.

        The crossings are committed last, so a retry after a partial failure still sees them as new.
        """
        with WorkFolder(self.spark, "trips") as work_dir:
            crossings_df, partitions = self._crossings.stage(
                trips.vehicle_crossings(batch_df), work_dir
            )
            existing_df = self._crossings.read(partitions)
            new_df = work_dir.save(
                crossings_df.join(existing_df, list(CROSSING_KEY), "left_anti")
            )
            self._extend_trips(
                trips.build_trip_segments(new_df, self._gap), batch_id, work_dir
            )
            self._crossings.commit(new_df, batch_id)

    def read(self) -> DataFrame:
        """Return the trips with their origin and destination."""
        return trips.with_trip_endpoints(self._trips.read())

    def _extend_trips(
        self, segments_df: DataFrame, batch_id: Delivery, work_dir: WorkFolder
    ) -> None:
        segments_df, earliest_start = work_dir.save_and_measure(
            segments_df, F.min("trip_start")
        )
        # Trips that ended well before the batch cannot change, so let the scan skip their files.
        is_recent = col("trip_end") >= lit(earliest_start) - 2 * self._gap
        existing_df = self._trips.read(among=segments_df.select("vehicle_id"))
        open_trips_df = work_dir.save(existing_df.filter(is_recent))
        merged_df = trips.merge_trip_segments(
            open_trips_df.unionByName(segments_df), self._gap
        )
        self._trips.revise(merged_df, batch_id, outdated=open_trips_df)
