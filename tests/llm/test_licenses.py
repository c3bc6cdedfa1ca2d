"""Tests for license detection. All copyright holders are fictional."""

import random
import textwrap

import pytest

from starsift.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from starsift.llm.licenses import scan_licenses, word_bigrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
)

FULL_TEXTS = dict(reversed(standard_templates()))


def dice(left, right):
    left = word_bigrams(left)
    right = word_bigrams(right)
    return 2 * len(left & right) / (len(left) + len(right))


def format_as_comment(text):
    return "\n#\n".join(
        textwrap.indent(textwrap.fill(" ".join(paragraph.split())), "# ")
        for paragraph in text.split("\n\n")
    )


def test_size_pruning_matches_brute_force(spark):
    rng, texts = random.Random(1), []
    for _, template in standard_templates():
        words = template.split()
        noisy_words = [
            word if rng.random() > 0.08 else "other"
            for word in words[: len(words) - rng.randrange(2)]
        ]
        texts += [
            " ".join(words),
            " ".join(noisy_words),
            " ".join([*words, prose(2, len(words) // 2)]),
        ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    template_bigrams = [
        (name, word_bigrams(template)) for name, template in standard_templates()
    ]
    for row, doc_bigrams in zip(rows, map(word_bigrams, texts), strict=True):
        neg_dice, name = min(
            (-2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams)), name)
            for name, bigrams in template_bigrams
        )
        assert (row["license"], row["dice"]) == (
            (name, -neg_dice) if -neg_dice >= 0.8 else (None, None)
        )
    assert 0.4 < sum(row["license"] is not None for row in rows) / len(rows) < 0.95


def test_locates_licenses_embedded_in_longer_texts(spark):
    bsd_text = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example Widgets Ltd"
    )
    texts = [
        f"{prose(1, 100_000)}\nRELEASED under the MIT licence!\n{prose(2, 9)}",
        f"# Copyright (c) 2019 Example Widgets. All rights reserved.\n\n\n\n\n{format_as_comment(bsd_text)}\n{prose(3, 400)}",
        f"{format_as_comment(FULL_TEXTS['Apache-2.0'])}\n{prose(4, 300)}",
        f"Licensed under CC BY-NC 4.0.\n{prose(5, 50)}\nLicensed under CC BY 4.0.",
        "The terms of the deal, and the rights of the holders, are under review.",
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert rows[0]["matches"] == [
        {"license": "MIT", "dice": 1.0, "first_line": 2, "last_line": 2}
    ]
    assert rows[1]["licenses"] == ["BSD-3-Clause", ALL_RIGHTS_RESERVED]
    assert rows[1]["matches"][1]["dice"] == pytest.approx(
        dice(bsd_text, FULL_TEXTS["BSD-3-Clause"]), abs=0.02
    )
    assert [match["license"] for match in rows[2]["matches"]] == ["Apache-2.0"]
    assert (rows[3]["license"], rows[3]["licenses"]) == (
        "CC-BY-4.0",
        ["CC-BY-4.0", "CC-BY-NC-4.0"],
    )
    assert rows[4]["licenses"] == []


def test_edge_case_texts_match_nothing_and_plan_has_no_python_udf_or_shuffle(spark):
    scanned_df = scan_licenses(documents(spark, EDGE_CASE_TEXTS).coalesce(2))
    assert "Python" not in get_physical_plan(
        scanned_df
    ) and "Exchange" not in get_physical_plan(scanned_df)
    assert [
        (row["license"], row["dice"], row["matches"])
        for row in collect_sorted_by_id(scanned_df)
    ] == [(None, None, [])] * 10


def test_supports_custom_templates_and_threshold(spark):
    docs = documents(spark, ["do as you like", "do as you must"])
    templates = [("it's \\ free", "Do as you like.")]
    assert [
        row["license"] for row in collect_sorted_by_id(scan_licenses(docs, templates))
    ] == ["it's \\ free", None]
    assert [
        row["dice"] for row in collect_sorted_by_id(scan_licenses(docs, templates, 0.6))
    ] == [1, 2 / 3]
