"""All conversations in this module are synthetic test data."""

import random

from linktime.llm.chat import deduplicate_conversations, render_conversations
from linktime.settings import MAX_BROADCAST_BYTES, MIN_SPLIT_ROWS
from linktime.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.samples import make_text, with_clashing_columns

ROLES = ("user", "assistant")


def make_turns_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def make_turn_rows(conversations):
    return [
        (conv_id, 10 * turn_index + conv_id, ROLES[turn_index % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn_index, text in enumerate(texts)
    ]


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    logs = ["".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(120)]
    expected = [
        (logs.index(log), len(log), logs.count(log))
        for log in set(logs)
        if not any(other.startswith(log) and other != log for other in logs)
    ]
    assert_same_rows(
        deduplicate_conversations(
            make_turns_df(spark, make_turn_rows(logs)).repartition(3)
        ),
        expected,
    )


def test_large_conversation_is_hashed_in_ranges_and_rendered_in_parts(spark, configure):
    configure({MIN_SPLIT_ROWS.key: 20, MAX_BROADCAST_BYTES.key: 0})
    texts = [f"turn {n}" for n in range(250)]
    turns_df = make_turns_df(spark, make_turn_rows([texts[:3], texts[:200], texts]))
    parts = render_conversations(turns_df, turns_per_part=100).orderBy("part").collect()
    assert [row[:3] for row in parts] == [(2, part, 250) for part in range(3)]
    assert "".join(row.text for row in parts) == render_chatml(
        *zip(ROLES * 125, texts, strict=True)
    )


def test_edge_case_rows(spark):
    long_text = make_text(1, 100_000)
    rows = [
        (1, 0, "user", "😀 hi<|im_end|>"),
        (1, 1, "assistant", long_text),
        (1, 1, "assistant", long_text),
    ]
    rows += [
        (2, None, "assistant", None),
        (2, 5, None, "first"),
        (None, 0, "user", "stray"),
    ]
    rows += [(3, 0, "user", "tie"), (3, 0, "user", "break"), (4, 7, "user", "break")]
    rows += [(4, 7, "user", "tie"), (5, 0, "system", "😀 hi<|im_end|>")]
    result_df = render_conversations(with_clashing_columns(make_turns_df(spark, rows)))
    first, second, tied, other_role = result_df.orderBy("conv_id").collect()

    assert first.text == render_chatml(
        ("user", "😀 hi< |im_end|>"), ("assistant", long_text)
    )
    assert [first.text[start:end] for start, end in first.trained_spans] == [
        f"{long_text}<|im_end|>"
    ]
    assert second.text == render_chatml(("unknown", "first"), ("assistant", ""))
    assert (tied.conv_id, tied.n_turns, tied.n_copies, tied.trained_spans) == (
        3,
        2,
        2,
        [],
    )
    assert other_role.conv_id == 5


def test_empty_input(spark):
    assert render_conversations(make_turns_df(spark, [])).collect() == []
