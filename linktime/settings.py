"""Tuning thresholds that control how a step executes, never which rows it processes.

They are read from the Spark configuration, so they can be set per cluster with ``--conf``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A join side up to this size is broadcast; a larger one is shuffled.
MAX_BROADCAST_BYTES = IntSetting("spark.linktime.maxBroadcastBytes", 64 * 1024 * 1024)

# Keys with at most this many rows are not worth splitting, regardless of skew.
MIN_SPLIT_ROWS = IntSetting("spark.linktime.minSplitRows", 20_000)

# Network regions with more edges than this are split before the route search.
MAX_REGION_ROWS = IntSetting("spark.linktime.maxRegionRows", 500_000)

# Above this sample count, feature vectors are not assembled for MLlib; gradient boosting trains
# on the separate window and link features instead.
MAX_ASSEMBLED_ROWS = IntSetting("spark.linktime.maxAssembledRows", 100_000)

# Maximum number of independent model fits or writes to run concurrently.
MAX_PARALLEL_JOBS = IntSetting("spark.linktime.maxParallelJobs", 6)


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before coalescing, at least the default parallelism."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
