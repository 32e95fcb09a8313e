"""Exact deduplication using Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are written to a spill table in the shared folder and hash-partitioned into buckets. Buckets
that fit in memory are deduplicated with an open-addressing hash table. Oversized buckets are
spilled recursively with a new hash function until none remain. Hashes are only used for bucketing
and lookup: two texts are duplicates only if they are byte-for-byte equal.

Each task pre-aggregates duplicates before spilling. A hot key, such as a text that makes up a third
of the corpus, therefore shrinks at every level even though no hash function could split it.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    xxhash64,
)

from linktime.llm.batches import to_list_array, lengths_to_offsets, rebatch_by_weight
from linktime.llm.documents import (
    TEXT_CODEC,
    doc_id,
    select_retained_documents,
    row_key,
    text_or_empty,
)
from linktime.operators.skew import fits_broadcast, apply_join_hint
from linktime.settings import get_shuffle_partitions
from linktime.sources.scratch import materialize

BUCKET_BYTES = 16 * 1024 * 1024

Normalizer = Callable[[pa.ChunkedArray], pa.ChunkedArray]

_RECORD_BYTES = 128
_BUCKETS_PER_TASK = 8

# A bucket always fits this many records, regardless of their size, so the recursion terminates.
_MIN_BUCKET_RECORDS = 8

# Columns describing a group of duplicate rows. ``tie`` breaks ties between rows with the same id.
_RECORD = ("content", "weight", "keep_id", "tie", "copies")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer | None = pc.ascii_lower,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Identify groups of exact duplicates and mark the row to keep in each.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``sha256`` and ``row_key`` for every
    input row.

    Texts are duplicates if they are identical after ``normalize`` (ASCII lowercasing by default),
    and ``sha256`` is computed on the normalized text. Null text is treated as empty. Exactly one
    row per group is kept: the one with the largest id, with null ids ranked lowest. Repeated rows
    count as duplicates. Empty input returns no rows. ``bucket_bytes`` bounds per-task memory and
    does not affect the result.
    """
    text = text_or_empty(docs)
    weight = least(
        octet_length(text) + _RECORD_BYTES, lit(bucket_bytes // _MIN_BUCKET_RECORDS)
    )
    records = docs.select(
        text.alias("content"),
        weight.cast("bigint").alias("weight"),
        doc_id(docs).alias("keep_id"),
        xxhash64(docs["text"]).alias("tie"),
        lit(1).cast("bigint").alias("copies"),
        row_key(docs).alias("member"),
    )
    return _resolve_duplicate_groups(records, bucket_bytes, normalize=normalize).select(
        "member.doc_id",
        "keep_id",
        col("copies").alias("group_size"),
        "kept",
        "sha256",
        col("member").alias("row_key"),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = pc.ascii_lower
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns unchanged."""
    return select_retained_documents(docs, find_exact_duplicates(docs, normalize))


class ContentHashTable:
    """Linear-probing hash table that assigns ids to up to ``capacity`` distinct byte strings."""

    def __init__(self, capacity: int, hasher: Callable[[bytes], int] = hash):
        self._slots: list[int | None] = [None] * (1 << (2 * capacity).bit_length())
        self._contents: list[bytes] = []
        self._hasher = hasher

    def number(self, content: bytes) -> int:
        """Return the zero-based id of ``content``, assigning the next id if it is new."""
        mask = len(self._slots) - 1
        slot = self._hasher(content) & mask
        while (content_id := self._slots[slot]) is not None:
            if self._contents[content_id] == content:
                return content_id
            slot = (slot + 1) & mask
        self._slots[slot] = len(self._contents)
        self._contents.append(content)
        return self._slots[slot]


def _resolve_duplicate_groups(
    records: DataFrame,
    bucket_bytes: int,
    level: int = 0,
    normalize: Normalizer | None = None,
) -> DataFrame:
    """Return each record's ``member`` and ``sha256`` with its group's deduplication result."""
    spill = _spill_distinct_contents(records, bucket_bytes, level, normalize)
    min_buckets = math.ceil(2 * _total_weight(spill) / bucket_bytes)
    num_buckets = max(
        min_buckets, _BUCKETS_PER_TASK * get_shuffle_partitions(records.sparkSession)
    )
    entries = spill.select(
        *_RECORD,
        col("entry").alias("member"),
        "hash",
        pmod("hash", num_buckets).alias("bucket"),
    )
    bucket_sizes = entries.groupBy("bucket").agg(F.sum("weight").alias("weight"))
    oversized = materialize(
        bucket_sizes.filter(col("weight") > bucket_bytes), "large-buckets"
    )

    if overflow_bytes := _total_weight(oversized):
        oversized = apply_join_hint(
            oversized.select("bucket"), fits_broadcast(oversized)
        )
        # Range partitioning keeps duplicates adjacent but still splits a huge group across tasks.
        overflow = (
            entries.join(oversized, "bucket", "left_semi")
            .repartitionByRange(
                math.ceil(overflow_bytes / bucket_bytes), "hash", "member"
            )
            .sortWithinPartitions("hash")
        )
        resolved = _resolve_buckets(
            entries.join(oversized, "bucket", "left_anti")
        ).unionByName(
            _resolve_duplicate_groups(overflow, bucket_bytes, level + 1).drop("sha256")
        )
    else:
        resolved = _resolve_buckets(entries)

    return (
        spill.select("entry", "members", "sha256")
        .join(resolved.withColumnRenamed("member", "entry"), "entry")
        .select("*", posexplode("members").alias("place", "member"))
        .withColumn("kept", col("kept") & (col("place") == 0))
        .select("member", "keep_id", "copies", "kept", "sha256")
    )


def _spill_distinct_contents(
    records: DataFrame, batch_bytes: int, level: int, normalize: Normalizer | None
) -> DataFrame:
    """Spill one ``entry`` per distinct content in each batch of ``batch_bytes`` bytes."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_weight(
            batches, lambda batch: batch["weight"].to_numpy(), batch_bytes
        ):
            if normalize:
                chunk = chunk.set_column(0, "content", normalize(chunk["content"]))
            yield from _merge_duplicate_records(chunk).to_batches()

    member_type = records.schema["member"].dataType.simpleString()
    deduplicated = records.select(*_RECORD, "member").mapInArrow(
        deduplicate_batches,
        "content string, weight bigint, keep_id bigint, tie bigint, copies bigint, "
        f"members array<{member_type}>",
    )
    entries = deduplicated.withColumns(
        {
            "entry": monotonically_increasing_id(),
            "hash": xxhash64(lit(level), "content"),
            "sha256": sha2("content", 256),
        }
    )
    return materialize(entries, f"spill-{level}", compression=TEXT_CODEC)


def _resolve_buckets(entries: DataFrame) -> DataFrame:
    """Deduplicate buckets that fit in memory and return the result for each ``member``."""

    def deduplicate_bucket(bucket: pa.Table) -> pa.Table:
        return _merge_duplicate_records(bucket).select(["keep_id", "copies", "members"])

    return (
        entries.groupBy("bucket")
        .applyInArrow(
            deduplicate_bucket, "keep_id bigint, copies bigint, members array<bigint>"
        )
        .select("*", posexplode("members").alias("place", "member"))
        .select("member", "keep_id", "copies", (col("place") == 0).alias("kept"))
    )


def _merge_duplicate_records(records: pa.Table) -> pa.Table:
    """Return one record per distinct content, with the member to keep first in ``members``."""
    hash_table = ContentHashTable(len(records))
    contents = records["content"].cast(pa.large_binary()).to_pylist()
    content_ids = np.fromiter(map(hash_table.number, contents), np.int64, len(contents))

    priority_order = pc.sort_indices(
        records, [("keep_id", "descending"), ("tie", "descending")]
    )
    order = priority_order.to_numpy()
    order = order[np.argsort(content_ids[order], kind="stable")]
    offsets = lengths_to_offsets(np.bincount(content_ids))
    group_sizes = np.add.reduceat(records["copies"].to_numpy()[order], offsets[:-1])
    return (
        records.select(["content", "weight", "keep_id", "tie"])
        .take(order[offsets[:-1]])
        .append_column("copies", pa.array(group_sizes))
        .append_column(
            "members",
            to_list_array(offsets, records["member"].take(order).combine_chunks()),
        )
    )


def _total_weight(rows: DataFrame) -> int:
    return rows.agg(F.sum("weight")).first()[0] or 0
