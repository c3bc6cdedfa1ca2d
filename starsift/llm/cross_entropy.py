"""Rank documents by how much better a target n-gram model predicts them than a background model does.

This is the cross-entropy difference of Moore and Lewis (2010). Both models use the same vocabulary, order and
smoothing, so their per-token losses are comparable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.kernels import to_list_array
from starsift.llm.batches import (
    to_struct_array,
    lengths_to_offsets,
    map_column_slices,
    lengths_to_segment_ids,
    concat_ranges,
    iter_task_slices,
    with_struct_fields,
)
from starsift.llm.words import split_words
from starsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

NGRAM_ORDER = 3
MIN_COUNT = 2
DISCOUNT = 0.7

# Limits on the data broadcast to every task: the target vocabulary and the most frequent n-grams.
MAX_VOCABULARY_SIZE = 2_000_000
MAX_BROADCAST_NGRAMS = 500_000

MODEL_NAMES = ("target", "background")

# An n-gram is encoded as one integer whose digits are its token ids. Ids start at 1, so 0 is the empty n-gram.
_START, _END, _UNKNOWN, _FIRST_WORD = range(1, 5)

# Number of n-gram counts a task buffers before it pre-aggregates and flushes them.
_MAX_BUFFERED_COUNTS = 2_000_000


class NgramModelPair(NamedTuple):
    """Target and background n-gram models, stored in one table of ``gram, seen, target, background``.

    Each weight is the n-gram's contribution, in bits, to the log-likelihood of a text that contains it. It combines
    the log ratio of its probability to the backed-off estimate from its suffix with its backoff weight as a context.
    """

    vocabulary: pa.Array
    order: int
    weights: DataFrame


def train_ngram_models(
    target: DataFrame,
    background: DataFrame,
    order: int = NGRAM_ORDER,
    min_count: int = MIN_COUNT,
    discount: float = DISCOUNT,
) -> NgramModelPair:
    """Train an n-gram model on the ``text`` of each DataFrame, smoothed by interpolated absolute discounting.

    The vocabulary is all words that occur at least ``min_count`` times in the target; both models map other words
    to one unknown token. A vocabulary too large to encode n-grams of this order raises ``ValueError`` and is never
    truncated. Null texts are treated as empty, duplicate rows all count, and a model trained on no text is uniform.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "the order must be at least 1, and the discount above 0 and at most 1"
        )
    vocabulary = _build_vocabulary(
        target,
        min_count,
        min(MAX_VOCABULARY_SIZE, int(2 ** (63 / order)) - _FIRST_WORD - 1),
    )
    base = len(vocabulary) + _FIRST_WORD

    def count_for_model(df: DataFrame, model: str) -> DataFrame:
        counts = df.mapInArrow(
            lambda batches: _count_ngrams(batches, vocabulary, order),
            "gram bigint, n bigint",
        )
        return counts.selectExpr(
            "gram",
            *(f"{'n' if name == model else '0L'} AS {name}" for name in MODEL_NAMES),
        )

    partial_counts = count_for_model(target.select("text"), "target").union(
        count_for_model(background.select("text"), "background")
    )
    counts = materialize(
        partial_counts.groupBy("gram").agg(
            *(F.sum(model).alias(model) for model in MODEL_NAMES)
        )
    )

    probs = counts.sparkSession.range(1).selectExpr(
        "id AS gram", *_format_per_model(f"1D / {base - _END} AS p_{{0}}")
    )
    weight_terms = [
        probs.selectExpr("gram", "0L AS seen", *_format_per_model("log2(p_{0}) AS {0}"))
    ]
    intermediates = [counts]
    for n in range(1, order + 1):
        ngrams = counts.where(
            F.col("gram").between(base ** (n - 1), base**n - 1)
        ).selectExpr(
            "*",
            "target + background AS seen",
            f"gram DIV {base} AS context",
            f"gram % {base ** (n - 1)} AS suffix",
        )
        contexts = materialize(_compute_context_stats(ngrams, discount))
        suffixes = probs.selectExpr(
            "gram AS suffix", *_format_per_model("p_{0} AS suffix_{0}")
        )
        probs = _compute_probabilities(
            ngrams.join(suffixes, "suffix"), contexts, discount
        )
        if n < order:
            probs = materialize(probs)
        intermediates += [contexts, probs]
        weight_terms.append(
            contexts.selectExpr(
                "context AS gram",
                "seen",
                *_format_per_model("log2(backoff_{0}) AS {0}"),
            )
        )
        weight_terms.append(
            probs.selectExpr(
                "gram",
                "seen",
                *_format_per_model("log2(p_{0} / backed_off_{0}) AS {0}"),
            )
        )
    lower_order = reduce(DataFrame.union, weight_terms[:-1]).groupBy("gram")
    lower_order = lower_order.agg(
        F.max("seen").alias("seen"),
        *(F.sum(model).alias(model) for model in MODEL_NAMES),
    )
    weights = materialize(lower_order.union(weight_terms[-1]))
    release_materialized(*intermediates)
    return NgramModelPair(vocabulary, order, weights)


def cross_entropy_difference(
    docs: DataFrame,
    models: NgramModelPair,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Return ``doc_id, n_tokens, target_entropy, background_entropy, score`` for each row, ignoring other columns.

    Entropies are mean losses in bits per token. ``score`` is target minus background entropy, so lower is closer to
    the target. End-of-text counts as a token, so null and empty texts have one token. Duplicate rows are kept.

    Up to ``max_broadcast_ngrams`` of the most frequent n-grams are looked up map-side, and the rest with a join.
    The split does not affect scores, but it avoids skew by keeping hot keys out of the join.
    """
    vocabulary, order, weights = models
    is_frequent = F.col("seen") >= _broadcast_count_threshold(
        weights, max_broadcast_ngrams
    )
    frequent = weights.where(is_frequent).select("gram", *MODEL_NAMES).toArrow()
    frequent_index = pd.Index(frequent["gram"].to_numpy())
    frequent_weights = {
        model: np.append(frequent[model].to_numpy(), 0.0) for model in MODEL_NAMES
    }

    def score_frequent_ngrams(texts: pa.Array) -> pa.Array:
        n_tokens, text_indices, ngram_ids = _extract_ngrams(texts, vocabulary, order)
        positions = frequent_index.get_indexer(ngram_ids)
        sums = {
            model: np.bincount(
                text_indices, frequent_weights[model][positions], len(texts)
            )
            for model in MODEL_NAMES
        }
        unmatched = to_list_array(
            pa.array(ngram_ids[positions < 0]),
            np.bincount(text_indices[positions < 0], minlength=len(texts)),
        )
        return to_struct_array(n_tokens=n_tokens, **sums, rest=unmatched)

    partial_scores = map_column_slices(
        "text",
        score_frequent_ngrams,
        "n_tokens bigint, target double, background double, rest array<bigint>",
    )
    scored = with_struct_fields(docs.select("doc_id", "text"), partial_scores).drop(
        "text"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_weights = scored.select("row", F.explode("rest").alias("gram")).join(
        weights.where(~is_frequent), "gram"
    )
    rare_weights = rare_weights.groupBy("row").agg(
        *(F.sum(model).alias(f"rare_{model}") for model in MODEL_NAMES)
    )
    entropy_exprs = _format_per_model(
        "-({0} + coalesce(rare_{0}, 0)) / n_tokens AS {0}_entropy"
    )
    entropies = scored.join(rare_weights, "row", "left").selectExpr(
        "doc_id", "n_tokens", *entropy_exprs
    )
    return entropies.withColumn("score", F.expr("target_entropy - background_entropy"))


def _format_per_model(*templates: str) -> list[str]:
    return [template.format(model) for template in templates for model in MODEL_NAMES]


def _build_vocabulary(target: DataFrame, min_count: int, max_words: int) -> pa.Array:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (
            split_words(batch["text"]) for batch in iter_task_slices(batches)
        ):
            yield pa.record_batch(
                {
                    "word": words.spellings.cast(pa.binary()),
                    "n": np.bincount(words.spelling),
                }
            )

    counts = (
        target.select("text")
        .mapInArrow(count_words, "word binary, n bigint")
        .groupBy("word")
        .sum("n")
    )
    words, (n_words,) = materialize_with_metrics(
        counts.where(counts[1] >= min_count).select("word"), F.count("*")
    )
    if n_words > max_words:
        raise ValueError(
            f"{n_words} words are more than the {max_words} that this order allows; raise min_count"
        )
    vocabulary = words.toArrow()["word"].combine_chunks().cast(pa.large_binary()).sort()
    release_materialized(words)
    return vocabulary


def _extract_ngrams(
    texts: pa.Array, vocabulary: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token counts per text, and each n-gram's text index and id in text order, with one empty n-gram per token."""
    words = split_words(texts)
    base = len(vocabulary) + _FIRST_WORD
    word_ids = (
        pc.index_in(words.spellings, vocabulary)
        .fill_null(_UNKNOWN - _FIRST_WORD)
        .to_numpy()
        + _FIRST_WORD
    )
    n_words = words.per_text()
    text_boundaries = np.repeat(lengths_to_offsets(n_words), 2)[1:-1]
    token_ids = np.insert(
        word_ids[words.spelling], text_boundaries, np.tile([_START, _END], len(texts))
    )
    positions = concat_ranges(np.zeros_like(n_words), n_words + 2)

    ngram_ids = np.zeros((len(token_ids), order + 1), np.int64)
    for n in range(1, order + 1):
        ngram_ids[:, n] = np.roll(ngram_ids[:, n - 1], 1) * base + token_ids
    is_valid = positions[:, None] >= [1, *range(order)]
    return (
        n_words + 1,
        np.repeat(lengths_to_segment_ids(n_words + 2), is_valid.sum(axis=1)),
        ngram_ids[is_valid],
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts, excluding the empty n-gram and the start unigram, which predict no token."""

    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("gram", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"}).sort_by("gram").to_batches(1 << 16)

    buffer: list[pa.Table] = []
    for batch in iter_task_slices(batches):
        ngram_ids = _extract_ngrams(batch["text"], vocabulary, order)[2]
        buffer.append(
            pa.table(
                list(np.unique(ngram_ids[ngram_ids > _START], return_counts=True)),
                ["gram", "n"],
            )
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from aggregate_counts(buffer)
            buffer = []
    yield from aggregate_counts(buffer) if buffer else []


def _compute_context_stats(ngrams: DataFrame, discount: float) -> DataFrame:
    """Compute each context's counts and backoff weight, the probability mass reserved for the next lower order."""
    backoff_template = f"nvl(try_divide({discount}D * count_if({{0}} > 0), sum({{0}})), 1) AS backoff_{{0}}"
    agg_exprs = [
        "sum(seen) AS seen",
        *_format_per_model("sum({0}) AS total_{0}", backoff_template),
    ]
    return ngrams.groupBy("context").agg(*map(F.expr, agg_exprs))


def _compute_probabilities(
    ngrams: DataFrame, contexts: DataFrame, discount: float
) -> DataFrame:
    """Compute each n-gram's conditional probability ``p`` and its lower-order component, ``backed_off``."""
    ngrams = ngrams.join(contexts.drop("seen"), "context")
    ngrams = ngrams.selectExpr(
        "*", *_format_per_model("backoff_{0} * suffix_{0} AS backed_off_{0}")
    )
    prob_template = f"IF({{0}} > 0, ({{0}} - {discount}D) / total_{{0}}, 0) + backed_off_{{0}} AS p_{{0}}"
    return ngrams.selectExpr(
        "gram", "seen", *_format_per_model("backed_off_{0}", prob_template)
    )


def _broadcast_count_threshold(weights: DataFrame, max_ngrams: int) -> float:
    """Return a power-of-two count threshold that at most ``max_ngrams`` n-grams reach, or infinity to select none."""
    histogram = (
        weights.groupBy(F.length(F.bin("seen")).alias("octave")).count().collect()
    )
    threshold, n_ngrams = math.inf, 0
    for bit_length, count in sorted(histogram, reverse=True):
        n_ngrams += count
        threshold = 2 ** (bit_length - 1) if n_ngrams <= max_ngrams else threshold
    return threshold
