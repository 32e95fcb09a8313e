"""Weighted source mixing on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are reshuffled every epoch and split into blocks with a fixed word count.
Slot ``i`` of the mix maps to the golden-ratio point ``i / φ mod 1``, which falls in one
source's interval of the cumulative weights. A source's ``k``-th slot is joined with its ``k``-th
block. Any contiguous range of the schedule therefore matches the target proportions to within a
few blocks, whereas random sampling would deviate by the square root of the range's length.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract_all,
    row_number,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from linktime.functions.draws import hash_uniform
from linktime.llm.documents import WORD_PATTERN, row_key, text_or_empty
from linktime.llm.expressions import let
from linktime.operators.skew import apply_join_hint
from linktime.settings import MAX_BROADCAST_BYTES
from linktime.sources.scratch import materialize

BLOCK_WORDS = 2048

_SOURCE_BYTES = 128
_MAX_STRIDE_CANDIDATES = 200


@dataclass(frozen=True)
class MixPlan:
    """Plan for a weighted mix of sources.

    ``documents`` has one row per input row, with its ``size`` and its source's ``source_size`` and
    ``target``. Each row of ``pieces`` maps ``n_words`` words of a document, starting at
    ``first_word``, to a ``slot`` and ``block_offset``. The join key between the two is ``serial``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the number of words ``taken`` from each, including repeats."""
        words_taken = self.pieces.groupBy("serial").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(words_taken, "serial", "left").select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with their ``text``. Sort by slot and block offset to get the mix."""
        piece_cols = (
            "slot",
            "block_offset",
            "source",
            "epoch",
            "first_word",
            "n_words",
        )
        pieces_by_doc = self.pieces.groupBy("serial", "row_key").agg(
            collect_list(struct(*piece_cols)).alias("pieces")
        )
        texts = docs.select(row_key(docs), text_or_empty(docs)).dropDuplicates(
            ["row_key"]
        )
        spaced_words = regexp_extract_all(
            "text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )

        def extract_pieces(words: Column) -> Column:
            def with_text(piece: Column) -> Column:
                piece_words = F.slice(words, piece["first_word"] + 1, piece["n_words"])
                return piece.withField("text", concat_ws("", piece_words))

            return transform("pieces", with_text)

        pieces = let(spaced_words, extract_pieces)
        joined = pieces_by_doc.join(texts.hint("merge"), "row_key")
        return joined.select("row_key.doc_id", inline_outer(pieces))


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight, using ``default`` for sources not in ``weights``."""
    weight_map = create_map(*(lit(value) for pair in weights.items() for value in pair))
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    return lit([float(weight) for weight in weights])[col("position") % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, allocated to each ``source`` by weight.

    ``weight`` may reference the per-source columns ``source``, ``source_size``, ``n_documents`` and
    ``position``. Each source is capped at ``max_epochs`` times its size, and any shortfall is
    redistributed among the others by weight. Each source meets its target to the nearest word, so
    only its last block can be partial.

    Null is treated as a separate source. Null text and text without words have size 0 and are never
    selected. Every row counts as a document, even with a null or duplicate id. Empty input produces
    an empty mix. The plan depends only on the rows and the seed, not on row order or partitioning.
    """
    doc_sizes = docs.select(
        row_key(docs),
        docs["source"].cast("string").alias("source"),
        regexp_count(text_or_empty(docs), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        monotonically_increasing_id().alias("serial"),
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    sources = materialize(
        _compute_source_quotas(doc_sizes, weight, share, max_epochs, block_words),
        "source-quotas",
    )
    num_sources, num_slots, name_bytes = sources.agg(
        count("*"), F.sum("blocks"), F.sum(octet_length("source"))
    ).first()
    source_bytes = num_sources * _SOURCE_BYTES + (name_bytes or 0)
    can_broadcast = source_bytes <= MAX_BROADCAST_BYTES.of(docs.sparkSession)

    source_lookup = apply_join_hint(
        sources.withColumnRenamed("source", "name"), can_broadcast
    )
    documents = doc_sizes.join(
        source_lookup, col("source").eqNullSafe(col("name"))
    ).drop("name")
    schedule = _schedule_blocks(sources, num_sources, num_slots or 0, can_broadcast)
    pieces = _split_into_blocks(documents, block_words, seed).join(
        schedule, ["position", "block"]
    )
    return MixPlan(documents, pieces.drop("position"))


def find_golden_ratio_stride(num_slots: int) -> int:
    """Find a stride near ``num_slots / φ`` that spreads evenly and visits every slot.

    Multiples of the stride are taken modulo ``num_slots``. Smaller terms in the continued fraction
    of ``stride / num_slots`` give lower discrepancy.
    """

    def sum_partial_quotients(divisor: int) -> float:
        dividend, total = num_slots, 0
        while divisor:
            total += dividend // divisor
            dividend, divisor = divisor, dividend % divisor
        return total if dividend == 1 else math.inf

    ideal = (math.isqrt(5 * num_slots * num_slots) - num_slots) // 2
    candidates = range(
        max(1, ideal - _MAX_STRIDE_CANDIDATES), ideal + _MAX_STRIDE_CANDIDATES
    )
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def _compute_source_quotas(
    doc_sizes: DataFrame,
    weight: Column,
    share: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Return one row per source with its ``target``, integer word ``quota`` and block count."""
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_documents"))
        .withColumn(
            "position", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    cap = when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0.0)

    # Water-filling: sources reach their caps in order of cap / weight. Each source's level is the
    # remaining words per unit of weight if all earlier sources are capped. The true level is the
    # maximum of these.
    cap_window = Window.orderBy(try_divide(cap, "weight"), "position")
    global_window = Window.partitionBy()
    reverse_cap_window = Window.orderBy(
        try_divide(cap, "weight").desc(), desc("position")
    )
    remaining_words = share * F.sum("source_size").over(
        global_window
    ) - _exclusive_cumulative_sum(cap, cap_window)
    level = try_divide(remaining_words, F.sum("weight").over(reverse_cap_window))
    target = least(cap, col("weight") * F.max("level").over(global_window))
    return (
        sources.withColumn("level", level)
        .withColumn("target", target)
        .withColumn("quota", least(F.round("target").cast("bigint"), floor(cap)))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}"))
        .withColumn(
            "first_point",
            _exclusive_cumulative_sum(col("blocks"), Window.orderBy("position")),
        )
        .drop("level")
    )


def _schedule_blocks(
    sources: DataFrame, num_sources: int, num_slots: int, can_broadcast: bool
) -> DataFrame:
    """Assign each ``slot`` a source ``position`` and a ``block``, its rank within that source.

    Points are rounded to a lattice with one point per slot, so each source gets exactly one slot
    per block. Binning the lattice into equal-width cells turns the range join into an equi-join.
    """
    cell_width = num_slots // max(num_sources, 1) + 1
    cells_expr = f"sequence(first_point div {cell_width}, (first_point + blocks - 1) div {cell_width})"
    source_ranges = sources.filter(col("blocks") > 0).select(
        "position", "first_point", "blocks", explode(expr(cells_expr)).alias("cell")
    )
    point = (
        col("id").cast("decimal(19, 0)")
        * find_golden_ratio_stride(num_slots)
        % max(num_slots, 1)
    )
    assigned_slots = (
        sources.sparkSession.range(num_slots)
        .select(col("id").alias("slot"), point.cast("bigint").alias("point"))
        .withColumn("cell", expr(f"point div {cell_width}"))
        .join(apply_join_hint(source_ranges, can_broadcast), "cell")
        .filter("first_point <= point AND point < first_point + blocks")
    )
    bucket = expr(f"slot div {math.isqrt(num_slots * num_sources) + 1}")
    ranked = _with_offsets(assigned_slots, ["position"], bucket, ["slot"], lit(1))
    return ranked.select("position", col("offset").alias("block"), "slot")


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and split them into pieces at ``block`` boundaries."""
    epoch_docs = (
        documents.filter((col("size") > 0) & (col("quota") > 0))
        .withColumn("epoch", explode(expr("sequence(0, (quota - 1) div source_size)")))
        .withColumn("draw", hash_uniform(seed, "epoch", "row_key"))
    )
    bucket = floor(col("draw") * sqrt("n_documents"))
    doc_offsets = _with_offsets(
        epoch_docs, ["position", "epoch"], bucket, ["draw", "serial"], col("size")
    )

    start = col("start")
    end = col("end")
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    piece_end = least(end, block_start + block_words)
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    return (
        doc_offsets.withColumn(
            "start", col("epoch") * col("source_size") + col("offset")
        )
        .filter(start < col("quota"))
        .withColumn("end", least(start + col("size"), "quota"))
        .withColumn("block", explode(blocks))
        .select(
            *("serial", "row_key", "source", "position", "epoch", "block"),
            (piece_start - block_start).alias("block_offset"),
            (piece_start - start).alias("first_word"),
            (piece_end - piece_start).alias("n_words"),
        )
    )


def _with_offsets(
    df: DataFrame, keys: list[str], bucket: Column, order_cols: list[str], value: Column
) -> DataFrame:
    """Add ``offset``, the sum of ``value`` over the preceding rows with the same key.

    ``bucket`` must be non-decreasing when sorted by ``order_cols``. Sums are computed per bucket
    and then across bucket totals, so a very large source is never processed by a single task.
    """
    df = df.withColumn("stretch", bucket)
    bucket_keys = [*keys, "stretch"]
    totals = df.groupBy(bucket_keys).agg(F.sum(value).alias("total"))
    bucket_offset = _exclusive_cumulative_sum(
        col("total"), Window.partitionBy(keys).orderBy("stretch")
    )
    return df.join(
        totals.select(*bucket_keys, bucket_offset.alias("carried")), bucket_keys
    ).withColumn(
        "offset",
        col("carried")
        + _exclusive_cumulative_sum(
            value, Window.partitionBy(bucket_keys).orderBy(order_cols)
        ),
    )


def _exclusive_cumulative_sum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
