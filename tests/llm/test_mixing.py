import math

import numpy as np
import pytest

from linktime.llm import queries
from linktime.llm.mixing import find_golden_ratio_stride, mix_sources, weights_by_source
from linktime.settings import MAX_BROADCAST_BYTES
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.samples import documents, make_text, with_clashing_columns

WEIGHTS = {"web": 0.6, "books": 0.3, "code": 0.1}


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_meets_targets(usage_rows):
    sizes = {row.source: row.source_size for row in usage_rows}
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in usage_rows if row.source == source]
        assert sum(row.size for row in source_rows) == sizes[source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, make_text(n, 5 + n % 70), "aa", list(WEIGHTS)[n % 3]) for n in range(300)
    ]
    return documents(spark, [*rows, (300, "never wanted", "aa", "spam")])


@pytest.fixture(scope="module")
def pieces(docs):
    mix = mix_sources(docs, weights_by_source(WEIGHTS), block_words=16)
    return mix.texts(docs).toPandas().sort_values(["slot", "block_offset"])


def test_query_meets_every_source_target(spark, medium_dir):
    usage_df = queries.source_mix_usage(spark, medium_dir)
    assert "Python" not in get_physical_plan(
        usage_df
    ) and "Cartesian" not in get_physical_plan(usage_df)
    assert_meets_targets(usage_df.collect())


def test_every_schedule_window_follows_source_weights(pieces):
    slots = pieces.groupby("slot").agg(
        source=("source", "first"), words=("n_words", "sum")
    )
    assert list(slots.index) == list(range(len(slots))) and len(slots) > 600
    assert (slots.words != 16).sum() <= len(WEIGHTS)
    for source, weight in WEIGHTS.items():
        assert np.ptp(((slots.source == source) - weight).cumsum()) < 5


def test_chunks_reconstruct_documents_and_epochs_are_reshuffled(docs, pieces):
    web_chunks = pieces[pieces.source == "web"]
    first_epoch_texts = (
        web_chunks[web_chunks.epoch == 0].groupby("doc_id", sort=False).text.sum()
    )
    assert_same_rows(
        first_epoch_texts.items(), docs.where("source = 'web'").select("doc_id", "text")
    )
    second_epoch_ids = list(web_chunks[web_chunks.epoch == 1].doc_id.unique())
    assert second_epoch_ids != list(
        first_epoch_texts.index[: len(second_epoch_ids)]
    ) and second_epoch_ids != sorted(second_epoch_ids)


def test_mix_is_independent_of_partitioning_and_join_strategy(configure, docs, pieces):
    configure({MAX_BROADCAST_BYTES.key: 0})
    repartitioned_mix = mix_sources(
        docs.repartition(5), weights_by_source(WEIGHTS), block_words=16
    )
    assert_same_rows(repartitioned_mix.texts(docs), pieces.itertuples(index=False))


@pytest.mark.parametrize("slots", [1, 2, 6, 30_030, 10**12])
def test_stride_is_coprime_with_slot_count_and_near_golden_ratio(slots):
    stride = find_golden_ratio_stride(slots)
    assert math.gcd(stride, slots) == 1 and abs(stride - 0.6180339887499 * slots) < 201


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, "a"),
        (2, " \n", None, "empty"),
        (None, "x\xa0y z", None, None),
    ]
    rows += [(3, make_text(1, 30_000), None, "Z"), (4, make_text(2, 9000), None, "é")]
    rows += [(5, make_text(3), None, "a")] * 2
    usage_rows = (
        queries.build_standard_mix(with_clashing_columns(documents(spark, rows)))
        .usage()
        .collect()
    )
    assert_same_rows(
        [(row.doc_id, row.size) for row in usage_rows],
        [(1, 0), (2, 0), (None, 2), (3, 30_000), (4, 9000), (5, 60), (5, 60)],
    )
    assert_meets_targets(usage_rows)


@pytest.mark.parametrize("rows", [[], [(1, "")]], ids=["no rows", "no words"])
def test_empty_input(spark, rows):
    usage_df = queries.build_standard_mix(documents(spark, rows)).usage()
    assert_same_rows(usage_df, [(1, 0, 0, 0.0, 0, "web")] * len(rows))
