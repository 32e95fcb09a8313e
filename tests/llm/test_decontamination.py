import random
from itertools import combinations

import pytest

from linktime.llm import decontamination
from linktime.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    summarize_contamination,
    drop_contaminated,
)
from linktime.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.samples import documents, replace_words, make_text, with_clashing_columns


def make_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def has_overlap_brute_force(doc_text, item_text):
    doc_words = doc_text.split()
    item_words = item_text.split()
    return any(
        sum(
            a != b
            for a, b in zip(doc_words[i : i + 13], item_words[j : j + 13], strict=True)
        )
        <= 3
        for i in range(len(doc_words) - 12)
        for j in range(len(item_words) - 12)
    )


def test_detects_overlap_with_three_substitutions_at_any_position(spark):
    item_text = make_text(1, 13)
    texts = [
        replace_words(item_text, positions) for positions in combinations(range(13), 3)
    ]
    docs = documents(spark, enumerate([*texts, replace_words(item_text, [0, 1, 2, 3])]))
    overlaps_df = find_benchmark_overlaps(
        docs, make_benchmark_df(spark, [(7, item_text)])
    )
    assert_same_rows(overlaps_df.select("doc_id"), [(n,) for n in range(len(texts))])


@pytest.mark.parametrize("cell_bits", [1, 21], ids=["a full filter", "a roomy filter"])
def test_overlaps_match_brute_force(spark, monkeypatch, cell_bits):
    monkeypatch.setattr(decontamination, "_MAX_CELL_BITS", cell_bits)
    rng = random.Random(1)
    items = [(n, make_text(n, 25)) for n in range(4)]
    variants = (
        replace_words(items[n % 4][1], rng.sample(range(25), n % 13)) for n in range(80)
    )
    rows = [
        (n, f"{make_text(50 + n, n % 5)} {next(variants)} {make_text(150 + n, 9)}")
        for n in range(80)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, doc_text in rows
        for item_id, item_text in items
        if has_overlap_brute_force(doc_text, item_text)
    ]
    assert 30 < len(expected) < 75
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert_same_rows(overlaps_df.select("doc_id", "item_id").distinct(), expected)


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        OverlapConfig(masks=("111111",))


def test_edge_case_rows(spark):
    item_text = make_text(1, 30, "bb")
    short_text = make_text(2, 8)
    noisy_text = "!! ".join(replace_words(item_text, [10]).upper().split())
    long_prefix = f"😀 {make_text(3, 100_000)} "
    fragments = " ".join(item_text.split()[:7]), " ".join(item_text.split()[7:14])
    rows = [
        (1, None),
        (2, ""),
        (3, long_prefix + noisy_text),
        (None, short_text),
        (4, "too short"),
    ]
    rows += [
        (5, fragments[0]),
        (6, fragments[1]),
        (7, item_text),
        (7, item_text),
        (7, "clean"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (None, short_text),
            (2, "too short"),
            (3, None),
        ],
    )

    report_df = summarize_contamination(
        docs, find_benchmark_overlaps(docs, with_clashing_columns(benchmark_df))
    )
    assert_same_rows(
        report_df.drop("spans"),
        [(n, False, 0, 0) for n in (1, 2, 4, 5, 6, 7)]
        + [(3, True, 1, 30), (None, True, 1, 8), (7, True, 1, 30), (7, True, 1, 30)],
    )
    assert report_df.filter("doc_id = 3").first().spans == [
        (len(long_prefix), len(long_prefix + noisy_text), 1, 30, 1)
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id"), [(n,) for n in (1, 2, 4, 5, 6, 7)])


def test_empty_benchmark_or_documents(spark):
    rows = [(1, make_text(1))]
    assert (
        drop_contaminated(documents(spark, rows), make_benchmark_df(spark, [])).count()
        == 1
    )
    assert (
        find_benchmark_overlaps(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
