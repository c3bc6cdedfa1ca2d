"""Span-level language identification: candidates are filtered by script, then selected by Viterbi decoding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.kernels import to_list_array
from starsift.llm.batches import (
    MAX_SLICE_BYTES,
    to_struct_array,
    lengths_to_offsets,
    map_column_slices,
    concat_ranges,
    iter_task_slices,
    with_struct_fields,
)
from starsift.llm.words import (
    N_CLASSES,
    NEUTRAL,
    Words,
    hash_character_ngrams,
    split_words,
)
from starsift.sources.scratch import materialize_with_metrics, release_materialized

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_LANGUAGE_SCORE = 0.4
MAX_LANGUAGES = 256

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"

_NGRAM_SIZES = range(1, 5)
_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS

# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01

# Interpolation weight for smoothing each language's n-gram distribution with the average over all languages.
_SMOOTHING = 0.01

# Cap on one word's evidence against a language, in nats, so a single outlier cannot outweigh the switch penalty.
_MAX_WORD_EVIDENCE = 6.0


class LanguageModel(NamedTuple):
    """Languages, most frequent first, each with a row of script flags and a row of n-gram log-probabilities."""

    languages: list[str]
    uses_script: np.ndarray
    gram_scores: np.ndarray


def train_language_model(examples_df: DataFrame) -> LanguageModel:
    """Train a model by counting scripts and hashed character n-grams in ``text`` for each ``lang``.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows all count. Counts are pre-aggregated
    within each task, so a dominant language does not skew the shuffle. The model has a fixed size per language;
    more than ``MAX_LANGUAGES`` languages raises an error.
    """
    labelled_df = examples_df.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), "text"
    )
    partial_counts_df = labelled_df.mapInArrow(
        _count_features, "lang string, feature bigint, n bigint"
    )
    counts_df = partial_counts_df.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    counts_df, (n_languages,) = materialize_with_metrics(
        counts_df, F.expr("count_if(feature = 0)")
    )
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values, but a model holds at most {MAX_LANGUAGES} languages"
        )
    table = counts_df.toArrow()
    release_materialized(counts_df)

    languages, language_ids = np.unique(table["lang"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(languages), N_CLASSES + _N_BUCKETS))
    counts[language_ids, table["feature"].to_numpy()] = table["n"].to_numpy()
    frequency_order = np.argsort(-counts[:, :N_CLASSES].sum(axis=1), kind="stable")
    script_shares, ngram_probs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[frequency_order], [N_CLASSES])
    )
    background_probs = (ngram_probs.sum(axis=0) + 1 / _N_BUCKETS) / (len(languages) + 1)
    ngram_log_probs = np.log(
        (1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background_probs
    ).astype(np.float32)
    return LanguageModel(
        languages[frequency_order].tolist(),
        script_shares >= _MIN_SCRIPT_SHARE,
        ngram_log_probs,
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add the ``PREDICTION_SCHEMA`` columns for each document's full ``text``, replacing any with the same name.

    Each word is scored against the languages that use its script, then the best language sequence is decoded with
    a cost of ``switch_penalty`` nats per switch. ``spans`` holds the same-language runs as code-point offsets.
    ``lang_pred`` is the language covering the most letters, with ties going to the more frequent language.
    ``score`` is its fraction of the letters times the probability that its spans are in that language; letters in
    a script that no language uses lower that fraction.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts if the model has
    no languages. Each input row produces one output row, so duplicates are preserved. No shuffle is required.
    """
    slice_bytes = MAX_SLICE_BYTES * 8 // max(len(model.languages), 8)
    prediction = map_column_slices(
        "text",
        lambda texts: _predict(model, texts, switch_penalty),
        PREDICTION_SCHEMA,
        slice_bytes,
    )
    return with_struct_fields(docs_df, prediction)


def keep_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_LANGUAGE_SCORE,
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``, preserving the schema.

    ``languages`` defaults to all languages in the model. An empty model cannot classify, so it keeps every text
    that contains a letter.
    """
    if not model.languages:
        return docs_df.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(
        docs_df.select(F.struct("*").alias("row"), "text"), model
    )
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions_df.filter(
        is_target_language & (F.col("score") >= min_score)
    ).select("row.*")


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi path: a state (row) for each column of ``scores``, split into sequences by ``lengths``.

    Sequences are packed longest first and decoded together, so each time step is vectorized over contiguous columns.
    """
    n_active = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_starts = lengths_to_offsets(n_active)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_index = step_starts[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(length_rank, lengths)
    path_scores = np.empty(scores.shape)
    path_scores[:, packed_index] = scores

    steps = list(
        zip(step_starts.tolist(), step_starts[1:].tolist(), n_active[1:].tolist())
    )
    for prev_start, start, n in steps:
        prev_scores = path_scores[:, prev_start : prev_start + n]
        path_scores[:, start : start + n] += np.maximum(
            prev_scores, prev_scores.max(axis=0) - switch_penalty
        )

    path = path_scores.argmax(axis=0)
    columns = np.arange(len(packed_index))
    keeps_state = path_scores >= path_scores.max(axis=0) - switch_penalty
    for prev_start, start, n in reversed(steps):
        next_states = path[start : start + n]
        np.copyto(
            path[prev_start : prev_start + n],
            next_states,
            where=keeps_state[next_states, columns[prev_start : prev_start + n]],
        )
    return path[packed_index]


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words.only(words.script != NEUTRAL)


def _ngram_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for vocab_ids, hashes in hash_character_ngrams(words.spellings, _NGRAM_SIZES):
        yield vocab_ids, (hashes >> (64 - _BUCKET_BITS)).astype(np.intp)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count scripts, then n-gram buckets, per language. Feature 0 is not a script; it marks the language as present."""
    counts_by_language = defaultdict(lambda: np.zeros(N_CLASSES + _N_BUCKETS))
    for batch in iter_task_slices(batches):
        languages = batch["lang"].dictionary_encode()
        for language_id, language in enumerate(languages.dictionary.to_pylist()):
            words = _extract_alphabetic_words(
                batch["text"].filter(languages.indices.to_numpy() == language_id)
            )
            word_counts = np.bincount(words.spelling, minlength=len(words.spellings))
            counts_by_language[language][:N_CLASSES] += np.bincount(
                words.script, minlength=N_CLASSES
            )
            for vocab_ids, buckets in _ngram_buckets(words):
                counts_by_language[language][N_CLASSES:] += np.bincount(
                    buckets, word_counts[vocab_ids], _N_BUCKETS
                )
            if len(counts_by_language) > MAX_LANGUAGES:
                raise ValueError(
                    f"lang has more values than the {MAX_LANGUAGES} languages that a model holds"
                )
    for language, counts in counts_by_language.items():
        if counts.any():
            features = np.append(0, np.flatnonzero(counts))
            lang_column = pa.repeat(language, len(features))
            yield pa.record_batch(
                {
                    "lang": lang_column,
                    "feature": features,
                    "n": counts[features].astype(np.int64),
                }
            )


def _word_scores(model: LanguageModel, words: Words) -> np.ndarray:
    """Return each word's log-likelihood (one row per language), relative to the best candidate for its script."""
    log_likelihoods = np.zeros((len(model.languages), len(words.spellings)))
    for vocab_ids, buckets in _ngram_buckets(words):
        for row, ngram_log_probs in zip(log_likelihoods, model.gram_scores):
            row += np.bincount(vocab_ids, ngram_log_probs[buckets], len(row))
    scripts = np.zeros(len(words.spellings), np.intp)
    scripts[words.spelling] = words.script
    is_candidate = model.uses_script[:, scripts]
    is_unknown_script = ~is_candidate.any(axis=0)

    # Average over n-gram sizes, since each size covers the same letters.
    scores = np.where(
        is_candidate,
        log_likelihoods / len(_NGRAM_SIZES),
        np.where(is_unknown_script, 0.0, -np.inf),
    )
    scores -= scores.max(axis=0)
    return np.where(is_candidate, np.maximum(scores, -_MAX_WORD_EVIDENCE), scores).take(
        words.spelling, axis=1
    )


def _predict(
    model: LanguageModel, texts: pa.Array, switch_penalty: float
) -> pa.StructArray:
    words = _extract_alphabetic_words(texts)
    if not model.languages:
        words = words.only(np.zeros(len(words.text), bool))
        model = LanguageModel(
            [UNDETERMINED], np.zeros((1, N_CLASSES), bool), np.zeros((1, _N_BUCKETS))
        )
    n_texts = words.n_texts
    n_languages = len(model.languages)
    n_words = words.per_text()
    scores = _word_scores(model, words)
    path = viterbi_decode(scores, n_words, switch_penalty)

    word_lengths = words.end - words.start
    known_script_lengths = word_lengths * model.uses_script.any(axis=0)[words.script]
    letter_counts = np.bincount(
        words.text * n_languages + path, known_script_lengths, n_texts * n_languages
    ).reshape(n_texts, -1)
    top_language = letter_counts.argmax(axis=1)
    in_top_language = path == top_language[words.text]
    log_likelihoods = np.array(
        [
            np.bincount(words.text, np.where(in_top_language, row, 0), n_texts)
            for row in scores
        ],
        float,
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = likelihoods[top_language, np.arange(n_texts)] / likelihoods.sum(axis=0)
    coverage = letter_counts.max(axis=1) / np.maximum(
        np.bincount(words.text, word_lengths, n_texts), 1
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    span_boundaries = np.flatnonzero(
        np.diff(words.text * n_languages + path, prepend=-1, append=-1)
    )
    first_word = span_boundaries[:-1]
    last_word = span_boundaries[1:] - 1
    spans = to_struct_array(
        start=words.start[first_word],
        end=words.end[last_word],
        lang=labels.take(path[first_word]),
    )
    return to_struct_array(
        lang_pred=labels.take(np.where(n_words > 0, top_language, n_languages)),
        score=coverage * confidence,
        spans=to_list_array(
            spans, np.bincount(words.text[first_word], minlength=n_texts)
        ),
    )
