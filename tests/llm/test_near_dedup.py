import random
from itertools import combinations

import numpy as np
import pytest

from linktime.llm import near_dedup, queries
from linktime.llm.minhash import MinHashConfig, compute_signatures
from linktime.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from linktime.settings import MAX_BROADCAST_BYTES
from tests.comparing import assert_same_rows
from tests.llm.samples import documents, replace_words, make_text, with_clashing_columns

STRICT_SIMILARITY = MinHashConfig(shingle_words=3, percent=85)
RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def deduplicate_brute_force(rows, config):
    shingle_sets = {
        doc_id: shingles(text, config.shingle_words) for doc_id, text in rows
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= config.percent * len(
            left_set | right_set
        ):
            merged_ids = {components[left_id], components[right_id]}
            components |= {
                doc_id: min(merged_ids)
                for doc_id in shingle_sets
                if components[doc_id] in merged_ids
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = deduplicate_brute_force(rows, STRICT_SIMILARITY)
    assert_same_rows(queries.near_copy_groups(spark, small_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, MAX_BROADCAST_BYTES.default])
def test_finds_near_duplicates_across_small_blocks(spark, configure, broadcast_bytes):
    configure({MAX_BROADCAST_BYTES.key: str(broadcast_bytes)})
    rng = random.Random(1)
    original = make_text(1, 120)
    shared_passage = make_text(2, 70)
    near_threshold_texts = [
        replace_words(original, rng.sample(range(120), rng.randint(1, 4)), f"v{n}")
        for n in range(90)
    ]
    chained_texts = [
        replace_words(make_text(3, 120), range(0, 8 * n, 4)) for n in range(15)
    ]
    overlapping_texts = [
        f"{shared_passage} {make_text(100 + n, 12)}" for n in range(40)
    ]
    rows = list(
        enumerate(
            rng.sample([*near_threshold_texts, *chained_texts, *overlapping_texts], 145)
        )
    )

    expected = deduplicate_brute_force(rows, STRICT_SIMILARITY)
    assert 60 < sum(is_kept for *_, is_kept in expected) < 110
    result_df = find_near_duplicates(
        documents(spark, rows).repartition(3), STRICT_SIMILARITY, block_bytes=12_000
    )
    assert_same_rows(result_df.select(RESULT_COLUMNS), expected)


def test_large_near_duplicate_group_requires_linear_work(spark, monkeypatch):
    tile_sizes = []
    original_merges = near_dedup._ComponentLabeler._merges

    def merges_spy(labeler, tiles_df):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return original_merges(labeler, tiles_df)

    monkeypatch.setattr(near_dedup._ComponentLabeler, "_merges", merges_spy)
    rows = [
        (n, replace_words(make_text(1, 200), [n % 200], f"v{n}")) for n in range(1200)
    ]
    result_df = find_near_duplicates(documents(spark, rows), block_bytes=100_000)
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(tile_sizes) < 1.1 * len(rows) and max(tile_sizes) < 0.1 * len(rows)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_b_bit_minhash_estimates_are_corrected_for_collisions(spark, bits):
    """Check the estimates for 300 independent pairs, each with Jaccard similarity 1/3."""
    config = MinHashConfig(shingle_words=1, bits=bits)
    word_ranges = (range(50 * (n % 2), 50 * (n % 2) + 100) for n in range(600))
    rows = [
        (n, " ".join(f"{n // 2}-{word}" for word in word_range))
        for n, word_range in enumerate(word_ranges)
    ]
    signature_rows = (
        compute_signatures(documents(spark, rows), config).orderBy("row_key").collect()
    )
    pairs = np.array([row.signature for row in signature_rows]).reshape(
        300, 2, 4 * bits
    )
    estimates = np.concatenate([config.estimate(pair[0], pair[1:]) for pair in pairs])

    match_probability = 2**-bits + (1 - 2**-bits) / 3
    std_if_independent = np.sqrt(match_probability * (1 - match_probability) / 256) / (
        1 - 2**-bits
    )
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() == pytest.approx(std_if_independent, rel=0.12)


def test_edge_case_rows(spark):
    long_text = make_text(1, 50_000)
    threshold_text = make_text(2, 22)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "A  b"),
        (5, "a\nB"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, long_text),
        (9, replace_words(long_text, [49_999])),
        (10, long_text[: len(long_text) // 2]),
    ]
    rows += [(11, threshold_text), (12, threshold_text.rsplit(" ", 3)[0])]
    rows += [(13, threshold_text.split(" ", 4)[4])]
    null_or_duplicate_id_rows = [
        (None, "a b"),
        (None, "alone"),
        (14, "twice"),
        (14, "twice"),
    ]
    docs = with_clashing_columns(documents(spark, rows + null_or_duplicate_id_rows))

    expected = deduplicate_brute_force(rows, STRICT_SIMILARITY)
    assert [component_id for _, _, component_id, _ in expected[-3:]] == [11, 11, 13]
    expected += [(None, 1, 4, False), (None, 1, None, True), *[(14, 1, 14, True)] * 2]
    assert_same_rows(
        find_near_duplicates(docs, STRICT_SIMILARITY).select(RESULT_COLUMNS), expected
    )

    deduplicated_df = drop_near_duplicates(docs, STRICT_SIMILARITY)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), {(row[0],) for row in expected if row[-1]}
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
