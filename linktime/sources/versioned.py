"""Versioned Parquet tables with atomic, incremental batch commits.

Each batch writes only its own rows to a new folder, then creates the next numbered commit file,
which lists the folders that make up the table. Readers load the latest commit and merge rows by
key (merge-on-read). A batch that fails midway leaves the table unchanged and is safe to retry.
A table supports one writer at a time. The writer cleans up its own superseded folders and never
deletes those from earlier runs.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, desc, lit, pmod
from pyspark.sql.types import StructType

from linktime.operators.ranking import top_rows
from linktime.settings import get_shuffle_partitions
from linktime.sources import files
from linktime.sources.scratch import WorkFolder
from linktime.sources.tables import write_parquet

# Partition IDs wrap around at this limit, so outlier timestamps cannot bloat the commit file.
MAX_PARTITIONS = 4096

# Number of same-tier folders in a partition that are compacted into one. A row is therefore
# rewritten once in 16 batches, twice in 256, and so on.
FOLDERS_PER_TIER = 16

# Superseded data is retained for this many more commits, so that slow readers can finish.
RETAINED_COMMITS = 24

_PARTITION = "partition"


@dataclass(frozen=True)
class Delivery:
    """Identifies a batch so that applying it is idempotent.

    Batches from the same ``source`` must arrive in ``number`` order, as micro-batches do.
    """

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    tiers: dict[str, int] = field(default_factory=dict)

    def due_for_compaction(self, key: str) -> list[str]:
        """Return the partition's latest folders if they fill a tier, otherwise an empty list."""
        latest = self.folders.get(key, [])[-FOLDERS_PER_TIER:]
        is_full = (
            len(latest) == FOLDERS_PER_TIER
            and len(set(map(self.tiers.get, latest))) == 1
        )
        return latest if is_full else []


class VersionedTable:
    """A table at ``path`` with schema ``ddl``, partitioned by the integer expression ``partition``.

    ``combine`` merges rows that share a key, and those rows must be in the same partition. Applying
    it to a subset of the rows first must not change the result. Partitioning a batch requires a
    shuffle, so prefer ``partition=None`` for tables that are always read in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        partition: Column | None,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._spark = spark
        self._path = str(path)
        self._schema = StructType.fromDDL(ddl)
        self._is_split = partition is not None
        partition_id = (
            pmod(partition, lit(MAX_PARTITIONS)) if self._is_split else lit(0)
        )
        self._partition = coalesce(partition_id, lit(0)).cast("int")
        self._combine = combine
        self._known = _Commit()
        self._last_needed: dict[str, int] = {}

    def read(
        self,
        partitions: Collection[int] | None = None,
        among: DataFrame | None = None,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``partitions`` and the keys in ``among``.

        When keys are unique within each batch, map-side aggregation only wastes memory. Pass the
        key columns as ``spread_by`` to repartition first. Partial and final aggregation then run in
        the same task, so the task count is doubled, unless the table has too few files to need it.
        """
        df = self._scan(self._folders(partitions))
        if spread_by and (input_files := df.inputFiles()):
            df = df.repartition(
                2 * min(len(input_files), get_shuffle_partitions(self._spark)),
                *spread_by,
            )
        return self._combine(
            df if among is None else df.join(among, among.columns, "semi")
        )

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition IDs of ``rows`` (at most ``MAX_PARTITIONS``)."""
        return rows.agg(collect_set(self._partition)).first()[0]

    def stage(
        self, rows: DataFrame, work_dir: WorkFolder
    ) -> tuple[DataFrame, list[int]]:
        """Materialize ``rows`` for reuse and collect their partition IDs in the process."""
        return work_dir.save_and_measure(rows, collect_set(self._partition))

    def has_applied(self, batch_id: Delivery) -> bool:
        """Return whether the batch has already been committed."""
        return self._newest_commit().applied.get(batch_id.source, -1) >= batch_id.number

    def commit(self, rows: DataFrame, batch_id: Delivery) -> None:
        """Append ``rows`` and compact full tiers. No-op if the batch is already committed."""
        if self.has_applied(batch_id):
            return
        previous = self._newest_commit()
        columns = self._schema.names
        to_compact = {key: previous.due_for_compaction(key) for key in previous.folders}
        rows = rows.select(columns)
        if compacted := {
            folder for folders in to_compact.values() for folder in folders
        }:
            rows = rows.union(self._combine(self._scan(compacted)).select(columns))

        version = previous.version + 1
        batch_dir = f"data/{version:010d}-{uuid.uuid4().hex}"
        partitioned_df = rows.withColumn(_PARTITION, self._partition)
        if self._is_split:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION)
        write_parquet(partitioned_df, files.join(self._path, batch_dir), _PARTITION)

        folders = {
            key: old[: len(old) - len(to_compact[key])]
            for key, old in previous.folders.items()
        }
        tiers = {
            folder: tier
            for folder, tier in previous.tiers.items()
            if folder not in compacted
        }
        for name in files.child_names(self._spark, files.join(self._path, batch_dir)):
            key, folder = name.removeprefix(f"{_PARTITION}="), files.join(
                batch_dir, name
            )
            folders.setdefault(key, []).append(folder)
            if to_compact.get(key):
                tiers[folder] = previous.tiers.get(to_compact[key][0], 0) + 1
        applied = previous.applied | {batch_id.source: batch_id.number}
        commit = _Commit(version, folders, applied, tiers)
        files.create_json(self._spark, self._commit_file(version), asdict(commit))
        self._last_needed[batch_dir] = version
        self._clear_own_updates(commit)

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit, for a retention job to delete."""
        referenced = set(self._folders())
        data_dir = files.join(self._path, "data")
        written = (
            files.join("data", batch_dir, partition)
            for batch_dir in files.child_names(self._spark, data_dir)
            for partition in files.child_names(
                self._spark, files.join(data_dir, batch_dir)
            )
        )
        return [
            files.join(self._path, folder)
            for folder in written
            if folder not in referenced
        ]

    def _clear_own_updates(self, commit: _Commit) -> None:
        referenced = {
            name.rpartition("/")[0]
            for names in commit.folders.values()
            for name in names
        }
        for batch_dir, version in list(self._last_needed.items()):
            if batch_dir in referenced:
                self._last_needed[batch_dir] = commit.version
            elif commit.version - version > RETAINED_COMMITS:
                files.remove_temp_folder(self._spark, files.join(self._path, batch_dir))
                del self._last_needed[batch_dir]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        paths = (files.join(self._path, folder) for folder in folders)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _folders(self, partitions: Collection[int] | None = None) -> list[str]:
        return [
            folder
            for key, folders in self._newest_commit().folders.items()
            if partitions is None or int(key) in partitions
            for folder in folders
        ]

    def _newest_commit(self) -> _Commit:
        """Find the latest commit by exponential search. Consecutive versions avoid a listing."""
        version, stride = self._known.version, 1
        while stride:
            if files.exists(self._spark, self._commit_file(version + stride)):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        if version > self._known.version:
            self._known = _Commit(
                **files.read_json(self._spark, self._commit_file(version))
            )
        return self._known

    def _commit_file(self, version: int) -> str:
        return files.join(self._path, "commits", f"{version:010d}.json")


class KeyedTable(VersionedTable):
    """A table with one current row per key. Upserts are appended, and the latest version wins."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        partition: Column,
        keys: Sequence[str],
    ):
        def get_latest_records(rows: DataFrame) -> DataFrame:
            return top_rows(rows, [desc("version"), "withdrawn"], 1, keys).drop(
                "position"
            )

        storage_ddl = f"{ddl}, version bigint, withdrawn boolean"
        super().__init__(spark, path, storage_ddl, partition, get_latest_records)

    def read(
        self,
        partitions: Collection[int] | None = None,
        among: DataFrame | None = None,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the latest row per key, excluding deleted keys; see ``VersionedTable.read``."""
        latest_df = super().read(partitions, among, spread_by)
        return latest_df.filter("NOT withdrawn").drop("version", "withdrawn")

    def revise(
        self, rows: DataFrame, batch_id: Delivery, outdated: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and soft-delete any ``outdated`` rows that they do not replace.

        The rows are evaluated even if the batch is already committed, because a stateful stream
        needs that to advance its state.
        """
        if self.has_applied(batch_id):
            rows.write.format("noop").mode("append").save()
            return
        rows = rows.withColumn("withdrawn", lit(False))
        if outdated is not None:
            tombstones_df = outdated.withColumn("withdrawn", lit(True))
            rows = rows.select(tombstones_df.columns).union(tombstones_df)
        version = lit(self._newest_commit().version + 1).cast("bigint")
        self.commit(rows.withColumn("version", version), batch_id)
