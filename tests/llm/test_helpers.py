from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from linktime.llm.batches import decode_texts, rebatch_by_weight
from linktime.llm.documents import select_retained_documents, row_key
from linktime.llm.expressions import find_regex_matches, cumulative_sums
from linktime.llm.words import Tokenizer, build_letter_tokenizer
from linktime.settings import MAX_BROADCAST_BYTES
from tests.comparing import assert_same_rows
from tests.llm.samples import documents, with_clashing_columns


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé \t\n\x0b\x00\x1c\xa0😀"), max_size=5))
def test_token_hashes_are_equal_iff_words_are_equal(texts):
    tokens = Tokenizer.at_white_space().split(texts)
    expected = [text.encode().lower().split() for text in texts]
    assert list(tokens.first) == [0, *accumulate(map(len, expected))]
    all_words = [word for words in expected for word in words]
    word_hash_pairs = set(zip(all_words, tokens.hashes.tolist(), strict=True))
    assert (
        len(word_hash_pairs) == len(set(all_words)) == len(set(tokens.hashes.tolist()))
    )


def test_letter_tokenizer_splits_on_punctuation_script_changes_and_ideographs():
    text = "Él dijo: hello,мир 42 漢字"
    tokens = build_letter_tokenizer().split([text])
    words = [
        text[start - 1 : end - 1]
        for start, end in zip(tokens.starts, tokens.ends, strict=True)
    ]
    assert words == ["Él", "dijo", "hello", "мир", "漢", "字"]


def test_rebatching_preserves_rows_and_ignores_input_batch_boundaries():
    batches = [pa.record_batch({"size": sizes}) for sizes in ([4, 4], [4, 30, 1], [1])]
    rebatched = rebatch_by_weight(batches, lambda batch: batch["size"].to_numpy(), 10)
    assert [batch["size"].to_pylist() for batch in rebatched] == [
        [4, 4, 4],
        [30],
        [1, 1],
    ]


def test_invalid_utf8_is_replaced():
    # Synthetic input with a deliberately invalid UTF-8 byte.
    assert decode_texts(pa.array([b"a\xffb"]).view(pa.string())) == ["a�b"]


@pytest.mark.parametrize("count", [0, 1, 256, 700])
def test_regex_matches_use_code_point_offsets(spark, count):
    numbers = lit(list(range(count))).cast("array<int>")
    matches = find_regex_matches(lit("😀 12" * count), r"\d+")
    row = spark.range(1).select(matches["end"], cumulative_sums(numbers)).first()
    assert row == ([4 * (n + 1) for n in range(count)], list(accumulate(range(count))))


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_keep_flags_apply_to_rows_with_null_or_duplicate_ids(
    spark, configure, broadcast_bytes
):
    configure({MAX_BROADCAST_BYTES.key: broadcast_bytes})
    rows = [
        (1, "stays"),
        (1, "goes"),
        (None, "stays"),
        (None, "goes"),
        (2, None),
        (2, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    keep_flags_df = docs.select(
        row_key(docs), (~col("text").eqNullSafe("goes")).alias("kept")
    )
    retained_df = select_retained_documents(docs, keep_flags_df)
    assert retained_df.columns == docs.columns
    assert_same_rows(
        retained_df.select("doc_id", "text"), [(1, "stays"), (None, "stays"), (2, None)]
    )
