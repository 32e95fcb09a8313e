import pytest

import corpus_pipeline
from linktime.sources.tables import create_local_dataframe, write_table
from tests.comparing import assert_same_rows
from tests.llm.samples import documents, replace_words, make_text, with_clashing_columns

QUESTION = make_text(999, 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_local_dataframe(
        spark, [(1, QUESTION), (None, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    clean_rows = [
        (n, make_text(n, 100), "aa", f"source {n % 2}") for n in range(10, 30)
    ]
    clean_rows += [(None, make_text(30), None, None), (31, make_text(31, 30_000))]
    dropped_by_stage = {
        "language_id": [(1, None), (2, ""), (3, "12 34")],
        "exact_dedup": [(4, clean_rows[0][1].upper()), clean_rows[1]],
        "near_dedup": [(40, replace_words(clean_rows[2][1], [50]))],
        "decontamination": [(5, f"{make_text(5)} {replace_words(QUESTION, [7, 20])}")],
    }
    rows = clean_rows + [
        row for dropped_rows in dropped_by_stage.values() for row in dropped_rows
    ]
    docs = with_clashing_columns(documents(spark, rows))
    *filter_stages, (_, mix_stage) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in filter_stages:
        docs = write_table(stage(spark, docs, folder), f"{folder}/{name}")
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert_same_rows(docs, with_clashing_columns(documents(spark, rows)))

    chunks = mix_stage(spark, docs, folder).collect()
    total_words = sum(len(row[1].split()) for row in clean_rows)
    assert sum(len(chunk.text.split()) for chunk in chunks) == pytest.approx(
        1.5 * total_words, abs=2
    )
    assert {chunk.doc_id for chunk in chunks} == {row[0] for row in clean_rows}


def test_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
