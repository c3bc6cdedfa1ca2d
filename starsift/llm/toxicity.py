"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no confirmed clean texts.

It minimises the non-negative positive-unlabelled risk of Kiryo, Niu, du Plessis and Sugiyama (2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.kernels import to_list_array
from starsift.llm.batches import (
    to_struct_array,
    lengths_to_offsets,
    map_column_slices,
    concat_ranges,
    iter_task_slices,
)
from starsift.llm.tables import bounded_sample
from starsift.llm.words import Words, split_words, hash_stems
from starsift.operators.joins import broadcast_if_small
from starsift.sources.scratch import materialize_with_metrics, scratch_scope

TOXICITY_THRESHOLD = 0.3
MAX_POSITIVES = 10_000
MAX_UNLABELLED = 30_000

# Limits on the training matrix: the number of terms and the number of non-zero entries.
MAX_FEATURES = 20_000
MAX_MATRIX_ENTRIES = 5_000_000

# Approximate cap on the training examples kept from each group of duplicates or near-duplicates.
_MAX_NEAR_DUPLICATES = 5

# The terms of a text are its words and their prefixes of these lengths.
_STEM_SIZES = range(4, 9)

# Feature selection thresholds: a term's estimated precision, and its log-likelihood ratio in nats.
_MIN_PRECISION = 0.4
_MIN_EVIDENCE = 3.5

# Longer texts contain more terms by chance, so their term counts are also normalised to this many words.
_PASSAGE_WORDS = 200

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 0.25


class ToxicityModel(NamedTuple):
    """A linear model over hashed terms, each with one weight for its count and one for its length adjustment."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each non-zero entry."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed(self) -> CooMatrix:
        return CooMatrix(self.shape[::-1], self.column, self.row, self.value)


@scratch_scope()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Train a PU classifier whose positives are the documents with ``toxic`` = 1 in ``labels``, joined on ``doc_id``.

    At most ``max_positives`` positive and ``max_unlabelled`` unlabelled documents are sampled by a hash of their
    ids, and groups of near-duplicates are downsampled. No document is treated as a confirmed negative. ``prior`` is
    the fraction of all documents that are toxic; it defaults to the mean of ``toxic``, which assumes that the
    labelled documents are a random sample.

    Null ids and labels are ignored, and a duplicate id counts as one example. If there are no positives, the model
    scores every text with the prior.
    """
    if prior is None:
        prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    positives = bounded_sample(
        labels.where("int(toxic) = 1").select("doc_id"), max_positives
    )
    unlabelled = bounded_sample(docs.select("doc_id"), max_unlabelled)
    flags = positives.withColumn("confirmed", F.lit(True)).union(
        unlabelled.withColumn("confirmed", F.lit(False))
    )
    flags = flags.groupBy("doc_id").agg(
        F.expr("any(confirmed) AS positive"), F.expr("any(!confirmed) AS unlabelled")
    )
    sampled = _with_minhash(
        docs.select("doc_id", "text").join(F.broadcast(flags), "doc_id")
    )
    count_exprs = F.count_if("positive"), F.count_if("unlabelled")
    sample, sample_counts = materialize_with_metrics(sampled, *count_exprs)
    capped_sample = _cap_near_duplicates(sample)
    n_positive, n_unlabelled = capped_sample.agg(*count_exprs).first()
    if not (prior and n_positive and n_unlabelled):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), _logit(prior))

    # Apply Bayes' rule to get the fraction of toxic texts after downsampling near-duplicates.
    prior = min(
        prior * (n_positive / sample_counts[0]) / (n_unlabelled / sample_counts[1]), 1
    )
    terms = _select_informative_terms(capped_sample, prior, n_positive, n_unlabelled)
    features, is_positive, is_unlabelled = _build_training_matrix(capped_sample, terms)
    return ToxicityModel(
        terms, *fit_positive_unlabelled(features, is_positive, is_unlabelled, prior)
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a whole text is toxic. Null and empty texts get the model's minimum score.

    A term's contribution is independent of text length, unless training showed that it also occurs in long
    non-toxic texts.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                np.maximum(
                    _extract_features(texts, model.terms).times(model.weights), 0
                )
                + model.bias
            )
        )

    return map_column_slices(text, score, "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``. Preserves the schema and requires no shuffle."""
    return docs.where(toxicity_score("text", model) < threshold)


def fit_positive_unlabelled(
    features: CooMatrix,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, minimising the non-negative PU risk under the Brier loss.

    The negative-class risk is estimated as the risk on unlabelled examples minus ``prior`` times that on positives.
    Only overfitting can make this negative, so it is clamped at zero. The bias alone cannot overfit, so it uses the
    gradient of the unclamped risk, which keeps the mean score near the prior.

    The Brier loss is used because it yields probabilities and is bounded. Under logistic loss the estimate is the
    difference of two large, noisy sums over clearly toxic texts, which masks false positives.
    """
    positive_weights = prior * is_positive / is_positive.sum()
    unlabelled_weights = is_unlabelled / is_unlabelled.sum()
    negative_weights = unlabelled_weights - positive_weights
    parameters = np.append(np.zeros(features.shape[1]), _logit(prior))
    weights = parameters[:-1]
    transposed = features.transposed()
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        probs = _sigmoid(features.times(weights) + parameters[-1])
        grad_scale = 2 * probs * (1 - probs)
        positive_grad = positive_weights * (probs - 1) * grad_scale
        unbiased_grad = positive_grad + negative_weights * probs * grad_scale
        logit_grad = unbiased_grad if negative_weights @ probs**2 > 0 else positive_grad
        gradient = np.append(
            transposed.times(logit_grad)
            + _WEIGHT_DECAY * weights / is_unlabelled.sum(),
            unbiased_grad.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-9), 1 - 1e-9)
    return float(np.log(probability / (1 - probability)))


def _with_minhash(sample: DataFrame) -> DataFrame:
    """Add a ``family`` column with the MinHash of each text's three-word shingles, which most near-duplicates share."""
    minhash_sql = "array_min(transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2))))"
    return (
        sample.withColumn("words", F.split("text", " "))
        .withColumn("family", F.expr(minhash_sql))
        .drop("words")
    )


def _cap_near_duplicates(sample: DataFrame) -> DataFrame:
    """Downsample near-duplicates, so that the words of a heavily duplicated text do not outrank real toxic terms."""
    large_groups = broadcast_if_small(
        sample.groupBy("family").count().where(f"count > {_MAX_NEAR_DUPLICATES}")
    )
    return sample.join(large_groups, "family", "left").where(
        f"count IS NULL OR pmod(hash(doc_id), count) < {_MAX_NEAR_DUPLICATES}"
    )


def _count_occurrences(
    words: Words, vocab_ids: np.ndarray, term_ids: np.ndarray, n_terms: int
) -> CooMatrix:
    """Build the document-term count matrix, given parallel arrays mapping vocabulary entries to their terms."""
    terms_per_vocab_id = np.bincount(vocab_ids, minlength=len(words.spellings))
    terms_per_word = terms_per_vocab_id[words.spelling]
    word_term_ids = term_ids[
        concat_ranges(
            lengths_to_offsets(terms_per_vocab_id)[words.spelling], terms_per_word
        )
    ]
    packed_coords, counts = np.unique(
        np.repeat(words.text, terms_per_word) << 32 | word_term_ids, return_counts=True
    )
    return CooMatrix(
        (words.n_texts, n_terms),
        packed_coords >> 32,
        packed_coords & 0xFFFFFFFF,
        counts,
    )


def _normalize_counts_by_length(counts: CooMatrix, words: Words) -> np.ndarray:
    """Return the values of ``counts``, scaled down for texts longer than ``_PASSAGE_WORDS`` words."""
    return counts.value * np.minimum(_PASSAGE_WORDS / words.per_text()[counts.row], 1)


def _extract_features(texts: pa.Array, terms: np.ndarray) -> CooMatrix:
    """Build a feature matrix, ordered by row, with two columns per term: its log count and its length adjustment.

    The adjustment is the change in the log count after length normalisation, and is never positive.
    """
    words = split_words(texts)
    vocab_ids, hashes = hash_stems(words.spellings, _STEM_SIZES)
    term_ids = pd.Index(terms).get_indexer(hashes)
    counts = _count_occurrences(
        words, vocab_ids[term_ids >= 0], term_ids[term_ids >= 0], len(terms)
    )
    log_counts = np.log2(1 + counts.value)
    values = np.column_stack(
        [
            log_counts,
            np.log2(1 + _normalize_counts_by_length(counts, words)) - log_counts,
        ]
    )
    columns = 2 * counts.column[:, None] + [0, 1]
    return CooMatrix(
        (len(texts), 2 * len(terms)),
        np.repeat(counts.row, 2),
        columns.ravel(),
        values.ravel(),
    )


def _count_document_frequencies(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each term's document frequency overall, among positives and among unlabelled examples.

    The last two are weighted, so that a long text in which the term is rare counts as less than one document.
    """
    words = split_words(examples["text"])
    vocab_ids, hashes = hash_stems(words.spellings, _STEM_SIZES)
    term_ids, terms = pd.factorize(hashes)
    counts = _count_occurrences(words, vocab_ids, term_ids, len(terms))
    # Multiples of 1/256 sum exactly in floating point, so the totals do not depend on partitioning.
    weights = (
        np.round(np.minimum(_normalize_counts_by_length(counts, words), 1) * 256) / 256
    )
    doc_freqs = {
        label: np.bincount(
            counts.column, weights * np.asarray(examples[label])[counts.row], len(terms)
        ).astype(float)
        for label in ("positive", "unlabelled")
    }
    return pa.record_batch(
        {
            "term": terms,
            "texts": np.bincount(counts.column, minlength=len(terms)),
            **doc_freqs,
        }
    )


def _select_informative_terms(
    sample: DataFrame, prior: float, n_positive: int, n_unlabelled: int
) -> np.ndarray:
    """Select the terms that are significantly overrepresented in positives, by descending log-likelihood ratio."""
    schema = "term bigint, texts bigint, positive double, unlabelled double"
    partial_freqs = sample.mapInArrow(
        lambda batches: map(_count_document_frequencies, iter_task_slices(batches)),
        schema,
    )
    doc_freqs = partial_freqs.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_freqs.columns[1:])
    )
    observed = F.col("positive")
    expected = (F.col("unlabelled") + 1) * n_positive / n_unlabelled
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    meets_min_precision = prior * observed / expected >= _MIN_PRECISION
    candidates = doc_freqs.where(
        (observed > expected)
        & meets_min_precision
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    top_terms = (
        candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(MAX_FEATURES)
        .toArrow()
    )
    cumulative_entries = 2 * np.cumsum(top_terms["texts"].to_numpy())
    return top_terms["term"].to_numpy()[cumulative_entries <= MAX_MATRIX_ENTRIES]


def _build_training_matrix(
    sample: DataFrame, terms: np.ndarray
) -> tuple[CooMatrix, np.ndarray, np.ndarray]:
    """Collect the feature matrix, with one row per ``doc_id``, and the positive and unlabelled masks."""

    def extract_entries(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, terms)
        entries = to_struct_array(column=features.column, value=features.value)
        return to_list_array(entries, np.bincount(features.row, minlength=len(texts)))

    rows = sample.withColumn(
        "entries",
        map_column_slices(
            "text", extract_entries, "array<struct<column: bigint, value: double>>"
        ),
    )
    examples = rows.groupBy("doc_id", "positive", "unlabelled").agg(
        F.max("entries").alias("entries")
    )
    table = examples.toArrow().sort_by("doc_id")
    entries = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    features = CooMatrix(
        (len(table), 2 * len(terms)),
        pc.list_parent_indices(entries).to_numpy(),
        columns,
        values,
    )
    return features, table["positive"].to_numpy(), table["unlabelled"].to_numpy()
