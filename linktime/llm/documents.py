"""Document keys and helpers for filtering documents by key.

A document is a row with an integer ``doc_id`` and a ``text``. Operators ignore other columns unless
documented, and never collide with their names. Ids may be null or non-unique, so results are joined
back on a ``row_key`` of id and text hash. Rows with the same key are duplicates of one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from linktime.operators.skew import fits_broadcast, apply_join_hint
from linktime.sources.scratch import materialize

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# For word counts and shingling, a word is any run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Makes intermediate text tables about a third smaller than Spark's default codec does.
TEXT_CODEC = "zstd"

_ROW_KEY_WIDTH = 4


def doc_id(docs: DataFrame) -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return docs["doc_id"].cast("bigint").alias("doc_id")


def text_or_empty(df: DataFrame, column: str = "text") -> Column:
    """Return the column as a string, with nulls replaced by the empty string."""
    return coalesce(df[column].cast("string"), lit("")).alias(column)


def row_key(docs: DataFrame) -> Column:
    """Build the document join key. Struct comparison is null-safe in Spark, so null ids also match.

    The type matches stored keys exactly. Otherwise a join would add an implicit cast and reshuffle
    texts that are already partitioned by the key.
    """
    return (
        struct(doc_id(docs), xxhash64(docs["text"])).cast(ROW_KEY_TYPE).alias("row_key")
    )


def filter_by_row_keys(
    docs: DataFrame, materialized_keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose ``row_key`` is in a materialized table, or drop them with ``left_anti``.

    Counts the keys and broadcasts them if they fit, to avoid shuffling the texts.
    """
    keys = materialized_keys.select(col("row_key").alias("wanted"))
    keys = apply_join_hint(keys, fits_broadcast(keys, _ROW_KEY_WIDTH))
    return docs.join(keys, row_key(docs) == keys["wanted"], how)


def select_retained_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one full row per document marked ``kept`` in ``keep_flags`` (one flag per input row)."""
    key_stats = keep_flags.groupBy("row_key").agg(
        count("*").alias("rows"), bool_or("kept").alias("kept")
    )
    duplicate_or_dropped = materialize(
        key_stats.filter((col("rows") > 1) | ~col("kept")), "verdicts"
    )
    row_struct = struct(docs["*"])
    deduplicated = (
        filter_by_row_keys(docs, duplicate_or_dropped.filter("kept"))
        .groupBy(row_key(docs))
        .agg(min_by(row_struct, xxhash64(to_json(row_struct))).alias("chosen"))
    )
    return filter_by_row_keys(docs, duplicate_or_dropped, "left_anti").union(
        deduplicated.select("chosen.*")
    )
