"""Language identification for whole documents and for spans within multilingual documents.

A word's candidate languages are limited to those written in its script. Naive Bayes scores the
candidates using the word and its character n-grams. Viterbi decoding, with a penalty for each
language switch, then labels the words. Consecutive words with the same label form a span.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, coalesce, col, desc, lit

from linktime.functions.draws import hash_uniform
from linktime.llm.batches import (
    decode_texts,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from linktime.llm.documents import text_or_empty
from linktime.llm.scripts import SCRIPTS
from linktime.llm.words import (
    HASH_BASE,
    Tokenizer,
    TokenizedTexts,
    build_letter_tokenizer,
)

UNDETERMINED = "und"

# The model is trained on a hash-based sample of about this many documents per language.
TRAINING_DOCUMENTS = 10_000

# In natural log units. A single word can never outweigh the switch penalty, but two words can.
SWITCH_PENALTY = 12.0
_MAX_WORD_EVIDENCE = 8.0

# A model uses 0.5 MB per language, so this cap keeps it small enough to send to every task.
MAX_LANGUAGES = 256
_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS

_LONGEST_NGRAM = 3
_POOLED_SHARE = 0.01
_MIN_SCRIPT_SHARE = 0.01
_RULED_OUT = -1e4
_SCORES_AT_ONCE = 10_000_000

VERDICT_TYPE = (
    "struct<lang: string, score: double, "
    "spans: array<struct<start: bigint, end: bigint, lang: string>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model for language identification.

    ``languages`` is sorted by descending frequency, and the three arrays have one row per language.
    ``writes`` is a language-by-script mask of the candidate languages for words in each script.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    writes: np.ndarray
    splitter: Tokenizer

    def word_scores(self, words: TokenizedTexts) -> np.ndarray:
        """Return log-likelihoods relative to each word's best language. The last row is ``und``."""
        vocab_ids, word_indices = _build_vocabulary(words)
        word_features, ngram_features, offsets = _features(words, word_indices)
        scores = np.zeros((len(self.languages) + 1, len(word_indices)), np.float32)
        for row, log_probs in zip(scores, self.log_likelihoods, strict=False):
            ngram_scores = np.add.reduceat(
                log_probs.take(ngram_features).sum(axis=0), offsets[:-1]
            )
            row[:] = log_probs.take(word_features) + ngram_scores / _LONGEST_NGRAM
        candidates = np.vstack([self.writes, ~self.writes.any(axis=0)])[
            :, words.scripts[word_indices]
        ]
        scores -= scores.max(axis=0, where=candidates, initial=-np.inf)
        scores = np.where(
            candidates, np.maximum(scores, -_MAX_WORD_EVIDENCE), _RULED_OUT
        )
        return scores.take(vocab_ids, axis=1)


def fit_language_model(
    labelled_docs: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring ``und`` rows and rows with a null in either.

    Sampling is based on a hash of the text, so it is independent of row order. Empty input produces
    a model with no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    valid_docs = (
        labelled_docs.select("text", "lang").dropna().where(col("lang") != UNDETERMINED)
    )
    ranked_langs = valid_docs.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(ranked_langs.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} different languages")

    tokenizer = build_letter_tokenizer()
    counts = np.zeros((len(doc_counts), _FEATURES + len(SCRIPTS)))
    if doc_counts:
        lang_id = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
        sample_rate = lit(
            [documents_per_language / count for count in doc_counts.values()]
        )[lang_id]
        sample = valid_docs.where(hash_uniform(0, "text") < sample_rate).select(
            "text", lang_id.alias("number")
        )
        observed = _count_features(sample, tokenizer, len(doc_counts)).toArrow()
        counts[observed["number"].to_numpy(), observed["feature"].to_numpy()] = (
            observed["count"].to_numpy()
        )

    feature_probs = _normalize_counts(counts[:, :_FEATURES])
    script_probs = _normalize_counts(counts[:, _FEATURES:])
    # Smooth towards the pooled distribution so an unseen feature scores the same in every language.
    pooled_probs = _normalize_counts(counts[:, :_FEATURES].sum(axis=0) + 1)
    return LanguageModel(
        tuple(doc_counts),
        np.log(_normalize_counts(np.array(list(doc_counts.values()), float))),
        np.log(
            (1 - _POOLED_SHARE) * feature_probs + _POOLED_SHARE * pooled_probs
        ).astype(np.float32),
        script_probs >= _MIN_SCRIPT_SHARE,
        tokenizer,
    )


def detect_language(
    text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY
) -> Column:
    """Return a struct of ``lang``, ``score`` and ``spans``, computed from all words in the text.

    ``lang`` is the known language covering the most letters; ties go to the more frequent language.
    ``score`` is its fraction of the letters multiplied by the model's confidence. Span offsets are
    zero-based, end-exclusive and in code points. Spans in a script that no known language uses are
    ``und``. Null text, text without letters, or an empty model yields ``und`` with score 0.
    """
    batch_bytes = _SCORES_AT_ONCE // max(5, len(model.languages) + 1)

    @arrow_udf(VERDICT_TYPE)
    def identify(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size(
            pa.table({"text": texts}).to_batches(), batch_bytes
        )
        predictions = [
            _predict_languages(decode_texts(batch["text"]), model, penalty)
            for batch in batches
        ]
        return pa.concat_arrays(predictions)

    # Mark as nondeterministic so the optimizer doesn't evaluate it in both a filter and a projection.
    return identify.asNondeterministic()(coalesce(text, lit("")))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows whose language score is at least ``min_score``, unchanged.

    The default threshold keeps a text that is evenly split between three known languages.
    An empty model cannot score texts, so it only drops those without letters.
    """
    if not model.languages:
        return docs.where(text_or_empty(docs).rlike(r"\p{L}"))
    return docs.where(detect_language(text_or_empty(docs), model)["score"] >= min_score)


def viterbi(scores: np.ndarray, text_offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return each word's label (a row index into ``scores``) on the highest-scoring path.

    Each label change within a text costs ``penalty``. Text ``i`` spans the columns from
    ``text_offsets[i]`` to ``text_offsets[i + 1]``. Each step is vectorized across all texts.
    """
    lengths = np.diff(text_offsets)
    starts = text_offsets[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    # Pack words in time-major order, longest text first, so each step is a contiguous slice.
    packed_order = starts[concat_ranges(0, active_counts)] + np.repeat(
        np.arange(len(active_counts)), active_counts
    )
    trellis = scores.take(packed_order, axis=1)
    steps = list(
        zip(
            lengths_to_offsets(active_counts).tolist(),
            active_counts.tolist(),
            strict=False,
        )
    )

    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for offset, count in steps:
        step_scores = trellis[:, offset : offset + count]
        step_scores += prev_scores[:, :count]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)

    path = trellis.argmax(axis=0)
    columns = np.arange(len(packed_order))
    next_labels = path[:0]
    for offset, count in reversed(steps):
        continuing = slice(offset, offset + len(next_labels))
        keeps_label = trellis[next_labels, columns[continuing]] >= -penalty
        np.copyto(path[continuing], next_labels, where=keeps_label)
        next_labels = path[offset : offset + count]
    labels = np.empty_like(path)
    labels[packed_order] = path
    return labels


def _predict_languages(
    texts: list[str], model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = model.splitter.split(
        [text if any(map(str.isalpha, text)) else "" for text in texts]
    )
    lengths = np.diff(words.first)
    num_languages = len(model.languages)
    scores = model.word_scores(words)
    scores[:num_languages, words.first[:-1][lengths > 0]] += model.log_priors[:, None]
    labels = viterbi(scores, words.first, penalty)

    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.first)
    span_starts = boundaries[:-1]
    span_text_ids = words.text_of(boundaries[:-1])
    span_labels = labels[boundaries[:-1]]
    letter_counts = np.zeros((len(texts), num_languages + 1))
    np.add.at(
        letter_counts,
        (span_text_ids, span_labels),
        np.add.reduceat(words.ends - words.starts, span_starts),
    )

    text_labels = np.full(len(texts), num_languages)
    text_scores = np.zeros(len(texts))
    if num_languages:
        top_labels = letter_counts[:, :num_languages].argmax(axis=1)
        text_ids = np.arange(len(texts))
        is_top = span_labels == top_labels[span_text_ids]
        logits = np.zeros((len(texts), num_languages))
        np.add.at(
            logits,
            span_text_ids[is_top],
            np.add.reduceat(scores[:num_languages], span_starts, axis=1).T[is_top],
        )
        confidence = _normalize_counts(
            np.exp(logits - logits.max(axis=1, keepdims=True))
        )
        text_labels = np.where(lengths > 0, top_labels, num_languages)
        text_scores = (
            _normalize_counts(letter_counts)[text_ids, top_labels]
            * confidence[text_ids, top_labels]
        )

    label_names = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [
            words.starts[span_starts] - words.origins[span_text_ids],
            words.ends[boundaries[1:] - 1] - words.origins[span_text_ids],
            label_names.take(span_labels),
        ],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            label_names.take(text_labels),
            text_scores,
            to_list_array(np.searchsorted(span_starts, words.first), spans),
        ],
        ["lang", "score", "spans"],
    )


def _count_features(
    sample: DataFrame, tokenizer: Tokenizer, num_languages: int
) -> DataFrame:
    """Count each ``feature`` per language ``number``. Scripts are indexed after the features."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_languages, _FEATURES + len(SCRIPTS)), np.int64)
        for batch in rebatch_by_text_size(batches, 2_000_000):
            lang_ids = batch["number"].to_numpy()
            for lang_id in np.unique(lang_ids):
                words = tokenizer.split(
                    decode_texts(batch["text"].filter(lang_ids == lang_id))
                )
                vocab_ids, word_indices = _build_vocabulary(words)
                word_features, ngram_features, offsets = _features(words, word_indices)
                word_counts = np.bincount(vocab_ids)
                np.add.at(totals[lang_id], word_features, word_counts)
                np.add.at(
                    totals[lang_id, _FEATURES:],
                    words.scripts[word_indices],
                    word_counts,
                )
                for ngram_row in ngram_features:
                    np.add.at(
                        totals[lang_id],
                        ngram_row,
                        np.repeat(word_counts, np.diff(offsets)),
                    )
        nonzero_indices = np.nonzero(totals)
        yield pa.record_batch(
            [*nonzero_indices, totals[nonzero_indices]], ["number", "feature", "count"]
        )

    partial_counts = sample.mapInArrow(
        count_partition, "number bigint, feature bigint, count bigint"
    )
    return partial_counts.groupBy("number", "feature").agg(
        F.sum("count").alias("count")
    )


def _build_vocabulary(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary id and the index of one occurrence of each distinct word."""
    vocab_ids, unique_hashes = pd.factorize(words.hashes)
    word_indices = np.empty(len(unique_hashes), np.int64)
    word_indices[vocab_ids] = np.arange(len(vocab_ids))
    return vocab_ids, word_indices


def _features(
    words: TokenizedTexts, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed word features, n-gram features and n-gram offsets for the selected words.

    The n-gram matrix has one row per n-gram length. An n-gram ends at each letter and at the
    padding position after the last letter.
    """
    starts = words.starts[word_indices]
    padded_lengths = words.ends[word_indices] - words.starts[word_indices] + 1
    offsets = lengths_to_offsets(padded_lengths)
    shift = np.uint64(64 - _FEATURE_BITS)
    letters = words.chars[concat_ranges(starts, padded_lengths)].astype(np.uint64)
    letters[offsets[1:] - 1] = ord(" ")

    ngram_features = np.empty((_LONGEST_NGRAM, len(letters)), np.int64)
    rolling_hash = letters * HASH_BASE
    for ngram_row in ngram_features:
        ngram_row[:] = rolling_hash >> shift
        rolling_hash = np.roll(rolling_hash, 1)
        rolling_hash[offsets[:-1]] = ~HASH_BASE
        rolling_hash = (rolling_hash + letters) * HASH_BASE
    return (
        (words.hashes[word_indices] >> shift).astype(np.int64),
        ngram_features,
        offsets,
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to sum to 1 along the last axis. All-zero rows stay zero."""
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), np.finfo(float).tiny)
