from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from linktime.llm import language, queries
from linktime.llm.language import (
    filter_by_language_score,
    detect_language,
    fit_language_model,
    viterbi,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import SYLLABLES, documents, make_text, with_clashing_columns


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, make_text(n, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "aa"] * 20)
    ]
    return documents(spark, [*rows, (None, None, "dd"), (99, "unlabelled", None)])


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_clashing_columns(labelled))


def detect_languages(spark, model, texts):
    docs = documents(spark, enumerate(texts))
    return [
        row[0] for row in docs.select(detect_language(col("text"), model)).collect()
    ]


def test_predicts_held_out_labels_accurately(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.document_languages(spark, medium_dir).join(docs, "doc_id").toPandas()
    )
    assert len(predictions) == docs.count() and 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.99
    assert predictions.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    mislabelled_df = labelled.withColumn(
        "lang", when(is_held_out, "zz").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = queries.document_languages(spark, str(tmp_path)).where(
        "doc_id < 99"
    )
    expected_df = labelled.where("doc_id < 99").select("doc_id", "lang")
    assert_same_rows(predictions_df.select("doc_id", "lang_pred"), expected_df)


def test_viterbi_matches_brute_force():
    scores = np.random.default_rng(1).normal(size=(3, 20))
    offsets = np.array([0, 6, 6, 7, 14, 20])
    labels = viterbi(scores, offsets, penalty=0.7)
    for start, end in pairwise(offsets):
        path_scores = {
            path: scores[path, range(start, end)].sum()
            - 0.7 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_creates_spans_for_foreign_passages_but_not_single_words(spark, model):
    passages = [
        make_text(200, 40),
        make_text(201, 10, "bb"),
        make_text(202, 3, "cc"),
        make_text(203, 20),
    ]
    mixed_text = "😀 " + ". ".join(passages)
    loanword_text = f"{make_text(204)} schungkeit {make_text(205)}"
    mixed_result, loanword_result = detect_languages(
        spark, model, [mixed_text, loanword_text]
    )
    assert [
        mixed_text[span.start : span.end] for span in mixed_result.spans
    ] == passages
    assert [span.lang for span in mixed_result.spans] == ["aa", "bb", "cc", "aa"]
    assert mixed_result.lang == "aa" and 0.7 < mixed_result.score < 0.9
    assert len(loanword_result.spans) == 1 and loanword_result.score == pytest.approx(1)


def test_unseen_words_are_classified_by_script(spark, model):
    cyrillic, greek = detect_languages(spark, model, ["щёфэ", "λόγος"])
    assert (cyrillic.lang, cyrillic.score) == ("cc", 1.0)
    assert (greek.lang, greek.score, greek.spans) == ("aa", 0.0, [(0, 5, "und")])


def test_edge_case_rows(spark, model):
    late_switch_text = f"{make_text(1, 10_000)} {make_text(2, 30_000, 'bb')}"
    *no_letter_results, long_result = detect_languages(
        spark, model, [None, "", "12 + 3", "́", late_switch_text]
    )
    assert (
        no_letter_results
        == [("und", 0.0, [])] * 4
        == detect_languages(spark, model, [None] * 4)
    )
    assert long_result.lang == "bb" and len(long_result.spans) == 2

    rows = [
        (1, None),
        (2, "?"),
        (3, "λόγος"),
        (None, make_text(3), None),
        *[(4, make_text(4))] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id"), [(None,), (4,), (4,)])


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert detect_languages(spark, empty_model, ["word"]) == [
        ("und", 0.0, [(0, 4, "und")])
    ]
    assert detect_languages(spark, empty_model, []) == []
    assert (
        filter_by_language_score(
            documents(spark, [(1, "word"), (2, "1")]), empty_model
        ).count()
        == 1
    )


def test_training_sample_is_independent_of_partitioning(labelled, model):
    sampled_model, repartitioned_model = (
        fit_language_model(df, 8) for df in (labelled, labelled.repartition(3))
    )
    assert np.array_equal(
        sampled_model.log_likelihoods, repartitioned_model.log_likelihoods
    )
    assert not np.array_equal(sampled_model.log_likelihoods, model.log_likelihoods)


def test_rejects_too_many_distinct_languages(labelled, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="different languages"):
        fit_language_model(labelled)
