import numpy as np
import pytest

from starsift.llm.toxicity import (
    CooMatrix,
    drop_toxic,
    fit_positive_unlabelled,
    toxicity_score,
    train_toxicity_model,
)
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose

# Synthetic placeholders for real insults.
INSULTS = ["grobnik", "snarfle", "vex"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus in which every fifth document is toxic."""
    return documents(
        spark,
        (prose(n, 40) + f" {INSULTS[n % 3]}" * (n % 5 == 0) for n in range(1_500)),
    )


@pytest.fixture(scope="module")
def confirmed(spark):
    return table(
        spark,
        LABEL_SCHEMA,
        [*((n, 1) for n in range(0, 600, 5)), (0, 1), (None, 1), (7, None), (-1, 1)],
    )


@pytest.fixture(scope="module")
def model(docs, confirmed):
    return train_toxicity_model(
        docs, confirmed, prior=0.2, max_positives=100, max_unlabelled=1_000
    )


def collect_toxicity_scores(docs, model):
    return np.array(
        [
            row["score"]
            for row in collect_sorted_by_id(
                docs.withColumn("score", toxicity_score("text", model))
            )
        ]
    )


def test_detects_unlabelled_toxic_texts_without_negative_examples(docs, model):
    assert [row["doc_id"] for row in collect_sorted_by_id(drop_toxic(docs, model))] == [
        n for n in range(1_500) if n % 5
    ]
    assert collect_toxicity_scores(docs, model).mean() == pytest.approx(0.2, abs=0.03)


def test_model_is_independent_of_partitioning(docs, confirmed, model):
    retrained_model = train_toxicity_model(
        docs.repartition(5),
        confirmed,
        prior=0.2,
        max_positives=100,
        max_unlabelled=1_000,
    )
    assert (retrained_model.terms == model.terms).all() and np.allclose(
        retrained_model.weights, model.weights
    )


def test_detects_word_variants_and_insults_at_end_of_long_text(spark, model):
    scores = collect_toxicity_scores(
        documents(
            spark, [*EDGE_CASE_TEXTS, "GROBNIKS!!", f"{'calm ' * 100_000}snarfle"]
        ),
        model,
    )
    assert (
        (scores[:-2] == scores.min()).all()
        and 0 <= scores.min() < 0.1
        and (scores[-2:] > 0.5).all()
    )


def test_term_found_in_long_clean_texts_is_toxic_only_at_high_density(spark):
    def make_text(n):
        if n % 5 == 0:
            return f"{prose(n, 60)} {'grobnik' if n % 2 else 'vex vex'}"
        return f"{prose(n, 2_000)} vex vex" if n % 10 == 1 else prose(n, 60)

    docs = documents(spark, map(make_text, range(1_000)))
    model = train_toxicity_model(
        docs, table(spark, LABEL_SCHEMA, [(n, 1) for n in range(0, 500, 5)]), prior=0.2
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(drop_toxic(docs, model))] == [
        n for n in range(1_000) if n % 5
    ]
    assert (
        collect_toxicity_scores(
            documents(spark, [f"{prose(-1, 2_000)} grobnik"]), model
        )[0]
        > 0.5
    )


def test_many_near_duplicates_of_one_toxic_text_do_not_mask_other_insults(
    spark, docs, monkeypatch
):
    monkeypatch.setattr("starsift.llm.toxicity.MAX_FEATURES", 50)
    base_text = prose(1, 300, "cha fo gi wu ze xa")
    near_duplicates_df = table(
        spark,
        "doc_id bigint, text string",
        [(n, f"{base_text} {n}") for n in range(2_000, 2_750)],
    )
    confirmed = table(
        spark, LABEL_SCHEMA, [(n, 1) for n in [*range(0, 600, 5), *range(2_000, 2_300)]]
    )
    model = train_toxicity_model(
        docs.union(near_duplicates_df), confirmed, prior=1_050 / 2_250
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(drop_toxic(docs, model))] == [
        n for n in range(1_500) if n % 5
    ]


def test_scores_fall_back_to_prior_without_positive_examples(spark, docs):
    sample_df = docs.filter("doc_id < 3")
    assert collect_toxicity_scores(
        sample_df, train_toxicity_model(docs, table(spark, LABEL_SCHEMA, []), 0.25)
    ) == pytest.approx([0.25] * 3)
    assert (
        collect_toxicity_scores(
            sample_df, train_toxicity_model(docs, table(spark, LABEL_SCHEMA, [(1, 0)]))
        ).max()
        < 1e-6
    )


def test_prior_correction_recovers_positives_missed_by_treating_unlabelled_as_negative():
    row_indices = np.arange(2_000)
    features = CooMatrix(
        (2_000, 1), row_indices[:400], np.zeros(400, int), np.ones(400)
    )

    def predict_probability_with_feature(prior):
        weights, bias = fit_positive_unlabelled(
            features, row_indices < 40, row_indices >= 0, prior
        )
        return 1 / (1 + np.exp(-weights[0] - bias))

    assert predict_probability_with_feature(prior=0.2) > 0.9
    assert predict_probability_with_feature(prior=0.02) == pytest.approx(0.1, abs=0.02)
