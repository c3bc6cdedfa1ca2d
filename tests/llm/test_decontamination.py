import re

import pytest

from starsift.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
)

QUESTION = prose(1, 25)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (2, "Née, x-ray!"),
    (3, None),
    (4, "?!"),
    (None, "zig zag"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"👍 {QUESTION.upper().replace(' ', ' -- ')}.",
    " ".join(QUESTION.split()[3:12]),
    " ".join(QUESTION.split()[3:13]),
    "x" + " ".join(QUESTION.split()[3:13]),
    "née X ray née x ray, then NÉE x ray and zig_zag",
    f"{prose(2, 150_000)} {QUESTION}",
]


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_overlap(text):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        size = min(len(item_words), 10)
        windows = (
            {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)}
            if item_words
            else set()
        )
        for i in (
            i for i in range(len(words)) if tuple(words[i : i + size]) in windows
        ):
            hit_positions.update(range(i, i + size))
            matched_ids.add(item_id)
    return (
        len(words),
        [words[i] for i in sorted(hit_positions)],
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("automaton_windows", [15, 1_000])
def test_contamination_matches_brute_force_with_one_or_more_automata(
    spark, automaton_windows
):
    benchmark = table(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, TEXTS), benchmark, automaton_windows=automaton_windows
        )
    )
    for row, text in zip(rows, TEXTS, strict=True):
        n_words, hit_words, item_ids = brute_force_overlap(text)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_words),
            item_ids,
        )
        assert [
            word
            for span in row["spans"]
            for word in split_words(text[span["start"] : span["end"]])
        ] == hit_words
    assert [row["n_hit"] for row in rows[-6:]] == [25, 0, 10, 0, 8, 25]


def test_windows_do_not_span_benchmark_columns(spark):
    benchmark = table(
        spark,
        "item_id string, question string, answer string",
        [("q", "a b c d", "e f g")],
    )
    docs = documents(spark, ["b c d", "c d e f", "e f g"])
    clean_df = drop_contaminated(
        docs, benchmark, ["question", "answer"], window_words=3
    )
    assert collect_sorted_by_id(clean_df) == [{"doc_id": 1, "text": "c d e f"}]
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)


def test_empty_benchmark_yields_no_matches(spark):
    result_df = find_contamination(
        documents(spark, ["a b"]), table(spark, "item_id bigint, text string", [])
    )
    assert [
        (row["n_words"], row["n_hit"], row["spans"])
        for row in collect_sorted_by_id(result_df)
    ] == [(2, 0, [])]
