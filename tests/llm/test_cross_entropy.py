import math
from collections import Counter, defaultdict

import pytest

from starsift.llm.cross_entropy import cross_entropy_difference, train_ngram_models
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import collect_sorted_by_id, documents, prose

TARGET = [*(prose(seed, 40, "a b c") for seed in range(6)), None]
CORPUS = [
    *(prose(seed, 60, "a b c d") for seed in range(10, 30)),
    None,
    "",
    "zzz",
    "a",
    "a",
    prose(3, 20_000, "a d"),
]


def brute_force_cross_entropy(training_texts, texts, order, discount=0.7):
    vocabulary = {
        word
        for word, n in Counter(" ".join(filter(None, TARGET)).split()).items()
        if n >= 2
    }

    def extract_ngrams(text):
        tokens = [
            "<s>",
            *(word if word in vocabulary else "?" for word in (text or "").split()),
            "</s>",
        ]
        return [
            (tuple(tokens[max(i - order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    counts_by_context = defaultdict(Counter)
    for context, token in (
        ngram for text in training_texts for ngram in extract_ngrams(text)
    ):
        for start in range(len(context) + 1):
            counts_by_context[context[start:]][token] += 1

    def probability(context, token):
        backoff_prob = (
            probability(context[1:], token) if context else 1 / (len(vocabulary) + 2)
        )
        counts = counts_by_context[context]
        return (
            (max(counts[token] - discount, 0) + discount * len(counts) * backoff_prob)
            / counts.total()
            if counts
            else backoff_prob
        )

    assert sum(
        probability(("a",) * (order - 1), token) for token in [*vocabulary, "?", "</s>"]
    ) == pytest.approx(1)
    return [
        -sum(math.log2(probability(*ngram)) for ngram in ngrams) / len(ngrams)
        for ngrams in map(extract_ngrams, texts)
    ]


@pytest.mark.parametrize(
    ("order", "broadcast_grams"), [(1, 10_000), (2, 0), (3, 40), (4, 100_000)]
)
def test_cross_entropy_matches_brute_force_for_any_broadcast_limit(
    spark, like_a_cluster, order, broadcast_grams
):
    models = train_ngram_models(
        documents(spark, TARGET), documents(spark, CORPUS), order
    )
    texts = [*CORPUS, prose(99, 200, "a b c e")]
    scored_df = cross_entropy_difference(
        documents(spark, texts), models, broadcast_grams
    )
    lengths = [len((text or "").split()) + 1 for text in texts]
    expected = zip(
        range(len(texts)),
        lengths,
        brute_force_cross_entropy(TARGET, texts, order),
        brute_force_cross_entropy(CORPUS, texts, order),
    )
    for row, expected_row in zip(collect_sorted_rows(scored_df), expected, strict=True):
        assert row == pytest.approx(
            (*expected_row, expected_row[2] - expected_row[3]), abs=1e-9
        )


def test_unseen_in_domain_texts_rank_first(spark):
    in_domain, out_of_domain = (
        [prose(seed, 80, syllables) for seed in range(30)]
        for syllables in ("a a a b c", "a b c c d")
    )
    corpus = documents(spark, in_domain[20:] + out_of_domain)
    scores = collect_sorted_by_id(
        cross_entropy_difference(
            corpus, train_ngram_models(documents(spark, in_domain[:20]), corpus, 2)
        )
    )
    assert max(row["score"] for row in scores[:10]) < min(
        row["score"] for row in scores[10:]
    )


def test_empty_models_are_uniform_and_duplicate_ids_are_scored_separately(spark):
    models = train_ngram_models(documents(spark, []), documents(spark, []), order=2)
    docs = documents(spark, ["a", "a", "a b"]).selectExpr(
        "bigint(NULL) AS doc_id", "text", "1 AS row", "2 AS target"
    )
    assert_same_rows(
        collect_sorted_rows(cross_entropy_difference(docs, models)),
        [(None, n, 1.0, 1.0, 0.0) for n in (2, 2, 3)],
    )


def test_rejects_vocabulary_too_large_for_ngram_order(spark):
    with pytest.raises(ValueError, match="raise min_count"):
        train_ngram_models(documents(spark, TARGET), documents(spark, []), order=20)
