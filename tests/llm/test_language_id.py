import itertools

import numpy as np
import pytest

from starsift.llm.language_id import (
    viterbi_decode,
    identify_languages,
    keep_languages,
    train_language_model,
)
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose

# Synthetic languages: two share the Latin script and the third uses Cyrillic.
SYLLABLES = {
    "soft": "la le li ma me na no",
    "hard": "kra tzu prk sch tok gru",
    "east": "да не по ру ки",
}
EXAMPLE_SCHEMA = "lang string, text string"


def generate_language_text(language, n_words):
    return prose(77, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, prose(seed, 200, syllables))
        for language, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return train_language_model(
        table(
            spark,
            EXAMPLE_SCHEMA,
            [*rows, rows[0], (None, "abc"), ("mute", "1"), ("soft", None)],
        )
    )


def test_viterbi_finds_optimal_path():
    def score_path(scores, path):
        return scores[path, np.arange(len(path))].sum() - 1.5 * np.count_nonzero(
            np.diff(path)
        )

    lengths = np.array([3, 0, 7, 1, 7, 5, 0])
    for seed in range(5):
        scores = np.random.default_rng(seed).normal(0, 2, (3, lengths.sum()))
        scores[0, ::4] = -np.inf
        boundaries = np.cumsum(lengths)[:-1]
        for doc_scores, path in zip(
            np.hsplit(scores, boundaries),
            np.split(viterbi_decode(scores, lengths, 1.5), boundaries),
        ):
            all_paths = (
                np.array(candidate, int)
                for candidate in itertools.product(range(3), repeat=len(path))
            )
            assert score_path(doc_scores, path) == pytest.approx(
                max(score_path(doc_scores, candidate) for candidate in all_paths)
            )


def test_spans_split_on_language_switches_but_not_isolated_words(spark, model):
    segments = [
        ("soft", generate_language_text("soft", 30)),
        ("hard", generate_language_text("hard", 60)),
        ("east", generate_language_text("east", 1)),
    ]
    texts = [
        "👍 " + ", 42 ".join(text for _, text in segments),
        f"{generate_language_text('soft', 9)} kratzu {generate_language_text('soft', 9)}",
    ]
    texts.append(
        f"{generate_language_text('soft', 20_000)} {generate_language_text('hard', 30_000)}"
    )
    mixed_row, isolated_word_row, long_row = collect_sorted_by_id(
        identify_languages(documents(spark, texts), model)
    )
    assert [
        (span["lang"], texts[0][span["start"] : span["end"]])
        for span in mixed_row["spans"]
    ] == segments
    assert mixed_row["lang_pred"] == "hard" and 0.6 < mixed_row["score"] < 0.9
    assert [span["lang"] for span in isolated_word_row["spans"]] == [
        "soft"
    ] and isolated_word_row["score"] > 0.99
    assert long_row["lang_pred"] == "hard" and len(long_row["spans"]) == 2


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ["soft", "east", "hard"]
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, [*EDGE_CASE_TEXTS, "λόγος"]), model)
    )
    assert [(row["lang_pred"], row["score"], row["spans"]) for row in rows[:4]] == [
        ("und", 0, [])
    ] * 4
    assert all(
        row["lang_pred"] in SYLLABLES and 0 <= row["score"] <= 1 for row in rows[4:]
    )
    assert (rows[-1]["lang_pred"], rows[-1]["score"]) == ("soft", 0)


def test_filter_keeps_confident_predictions_in_requested_languages(spark, model):
    docs = documents(
        spark,
        [
            generate_language_text("soft", 9),
            generate_language_text("east", 9),
            "λόγος",
            "123",
            None,
        ],
    )
    assert [
        row["doc_id"] for row in collect_sorted_by_id(keep_languages(docs, model))
    ] == [0, 1]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(keep_languages(docs, model, ["east"]))
    ] == [1]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    model = train_language_model(table(spark, EXAMPLE_SCHEMA, [(None, "abc")]))
    docs = documents(spark, ["abc", "123"])
    assert [
        row["lang_pred"]
        for row in collect_sorted_by_id(identify_languages(docs, model))
    ] == ["und", "und"]
    assert collect_sorted_by_id(keep_languages(docs, model)) == [
        {"doc_id": 0, "text": "abc"}
    ]
