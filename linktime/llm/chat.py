"""Render chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs every request stores a conversation once per turn, so each log is a prefix of
the next. Every turn gets a rolling hash of the conversation so far. A conversation whose final hash
matches a non-final hash of another is a prefix, and an anti-join drops it before rendering.

Input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.
Rows with a null ``conv_id`` are dropped. Null text is treated as empty, a null role as ``unknown``,
and a null turn sorts last. Duplicate rows count once. Distinct rows with the same turn number are
all kept, ordered by hash. Turn numbers are only used for ordering. Empty input returns no rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    expr,
    length,
    lit,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from linktime.llm.documents import text_or_empty
from linktime.llm.expressions import cumulative_sums
from linktime.operators.skew import (
    find_skewed_keys,
    fits_broadcast,
    apply_join_hint,
    with_running_total,
)
from linktime.sources.scratch import materialize

TURNS_PER_PART = 1000

_NULL_TURN_SENTINEL = 2**63 - 1
_TURN_KEY = ["conv_id", "turn", "digest"]
_PREFIX_KEY = ["position", "prefix_hash"]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def head(self, role: Column) -> Column:
        """Return the role header that precedes a turn's text."""
        single_line_role = translate(role, "\n", " ")
        return concat(lit(self.opening), self._defused(single_line_role), lit("\n"))

    def body(self, text: Column) -> Column:
        """Return a turn's text and closing marker, which together form the training target."""
        return concat(self._defused(text), lit(self.closing))

    def _defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so text cannot inject another turn."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_turns`` for conversations that are not a prefix of a longer one.

    Among identical conversations the smallest id is kept, and ``n_copies`` holds their count.
    """
    return _drop_prefix_conversations(_compute_prefix_hashes(_clean_turns(turns)))


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render deduplicated conversations as ``text``, with ``trained_spans`` for loss masking.

    Each conversation starts with a row for ``part`` 0. Turns beyond ``turns_per_part`` go into more
    parts, bounding row size without truncation. Span offsets are in code points, end exclusive.
    """
    turns = _clean_turns(turns)
    prefixes = _compute_prefix_hashes(turns)
    overflow_turns = prefixes.filter(col("position") > turns_per_part).select(
        *_TURN_KEY, expr(f"(position - 1) div {turns_per_part}").alias("part")
    )
    parts = (
        turns.join(
            apply_join_hint(overflow_turns, fits_broadcast(overflow_turns, 4)),
            _TURN_KEY,
            "left",
        )
        .groupBy("conv_id", coalesce("part", lit(0)).alias("part"))
        .agg(
            sort_array(collect_set(struct("turn", "digest", "role", "text"))).alias(
                "turns"
            )
        )
    )
    part_numbers = expr(f"sequence(0, (n_turns - 1) div {turns_per_part})")
    retained_parts = _drop_prefix_conversations(prefixes).withColumn(
        "part", explode(part_numbers)
    )

    def render_turn(turn: Column) -> Column:
        return concat(
            template.head(turn["role"]), template.body(turn["text"]), lit("\n")
        )

    def get_trained_span(turn: Column, turn_end: Column) -> Column:
        start = turn_end - 1 - length(template.body(turn["text"]))
        span = struct(start.alias("start"), (turn_end - 1).alias("end"))
        return when(turn["role"] == template.trained_role, span)

    turn_ends = cumulative_sums(transform("written", length))
    return (
        retained_parts.join(parts.hint("merge"), ["conv_id", "part"])
        .withColumn("written", transform("turns", render_turn))
        .select(
            *("conv_id", "part", "n_turns", "n_copies"),
            concat_ws("", "written").alias("text"),
            array_compact(zip_with("turns", turn_ends, get_trained_span)).alias(
                "trained_spans"
            ),
        )
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    content = concat_ws(":", length("role"), "role", "text")
    return (
        turns.filter(col("conv_id").isNotNull())
        .select(
            "conv_id",
            coalesce(col("turn").cast("bigint"), lit(_NULL_TURN_SENTINEL)).alias(
                "turn"
            ),
            coalesce("role", lit("unknown")).alias("role"),
            text_or_empty(turns),
        )
        .withColumn("digest", unhex(substring(sha2(content, 256), 1, 32)))
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute the 1-based ``position`` and rolling ``prefix_hash`` of each distinct turn.

    The prefix hash is a sum of 92-bit hashes of position and content. Unlike a hash chain, a sum
    can be computed in parallel, which is needed when one conversation has a large share of turns.
    """
    turn_keys = materialize(turns.select(_TURN_KEY).distinct(), "chat-turns")
    skewed_keys = find_skewed_keys(turn_keys, ["conv_id"])
    numbered = with_running_total(
        turn_keys, ["conv_id"], ["turn", "digest"], lit(1), skewed_keys
    )
    numbered = numbered.withColumnsRenamed(
        {"running_total": "position", "group_total": "n_turns"}
    )

    def parse_hex_slice(start: int, num_digits: int) -> Column:
        return conv(substring("placed", start, num_digits), 16, 10).cast(
            "decimal(19, 0)"
        )

    positional_hash = sha2(concat_ws(":", "position", F.hex("digest")), 256)
    hash_term = (parse_hex_slice(1, 15) * 2**32 + parse_hex_slice(16, 8)).cast(
        "decimal(28, 0)"
    )
    hashed_turns = (
        numbered.withColumn("placed", positional_hash)
        .withColumn("term", hash_term)
        .drop("placed")
    )
    prefix_sums = with_running_total(
        hashed_turns, ["conv_id"], ["position"], col("term"), skewed_keys
    )
    prefix_hash = col("running_total").alias("prefix_hash")
    return materialize(
        prefix_sums.select(*_TURN_KEY, "position", "n_turns", prefix_hash),
        "chat-prefixes",
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Drop prefixes by anti-join, deduplicating both sides to avoid skew from common openings."""
    is_last = col("position") == col("n_turns")
    conversations = (
        prefixes.filter(is_last)
        .groupBy(_PREFIX_KEY)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.filter(~is_last).select(_PREFIX_KEY).distinct()
    retained = conversations.join(proper_prefixes, _PREFIX_KEY, "left_anti")
    return retained.select("conv_id", col("position").alias("n_turns"), "n_copies")
