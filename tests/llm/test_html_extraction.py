"""Tests for HTML parsing and main-text extraction. All pages are synthetic."""

import itertools
import random

import numpy as np
import pytest

from starsift.llm.boosting import fit_boosted_trees
from starsift.llm.html_dom import DomForest, attribute_tokens
from starsift.llm.html_extraction import (
    decode,
    general_extractor,
    main_text,
    train_extractor,
)
from starsift.llm.html_layouts import labelled_page
from tests.builders import table
from tests.llm.corpus import collect_sorted_by_id, documents, prose

ARTICLE_BLOCKS = [
    "Harbour bridge reopens",
    "The old bridge carried traffic again on Monday, after two years of repairs that cost far more than planned.",
    "Engineers replaced every cable, and the deck is now wide enough for cyclists. Shops on both banks were relieved.",
    "It held.",
    "A second phase, which will renew the lighting and the footpaths, is due to begin in the spring.",
]
BODY = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in ARTICLE_BLOCKS[1:]
)
NAV_LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport and weather</a></ul>"
READER_COMMENT = "<p>I drove over it this morning, and frankly I cannot see what took them so long. Money well wasted.</p>"
LAYOUTS = [
    f"<header><h1>The Courier</h1><nav>{NAV_LINKS}</nav></header><div class='cookie-banner'><p>We use cookies.</p></div>"
    f"<main><article>{BODY}</article><section id='comments'><h2>Comments</h2>{f'<article>{READER_COMMENT}</article>' * 9}"
    f"</section></main><aside><h3>About us</h3>{READER_COMMENT}</aside><footer><p>Printed since 1901.</p></footer>",
    f"<div id=wrapper><div class=topMenu>{NAV_LINKS}</div><div class='post-content'>"
    f"{BODY.replace('<p>It', '<div class=advert>Buy two, get one free.</div><p>It')}</div>"
    f"<div class=sidebar>{READER_COMMENT}{NAV_LINKS}</div><form><p>Sign up for our letter.</p><input></form></div>",
    f"<div class=x1>{NAV_LINKS}</div><div class=x2><div class=x3>{BODY}</div><div class=x4><h3>More</h3>{NAV_LINKS}</div></div>"
    "<div class=x5>Printed since 1901. <a href='/t'>Terms</a></div>",
    f"<table><tr><td>{NAV_LINKS}<td>{BODY}</table>",
    f"<table><tr><td colspan=2>The Courier<tr><td class=menu>{NAV_LINKS}<td class=content>{BODY}"
    "<tr><td class=footer>Printed since 1901, and read all along the coast.</table>",
]


def extract_texts(spark, pages, extractor=None):
    text_col = main_text("text", extractor or general_extractor())
    return [
        row["text"]
        for row in collect_sorted_by_id(
            documents(spark, pages).withColumn("text", text_col)
        )
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n &amp;&#233;&nbsp;&lt;p&gt;<P>d<br>e<br> <br>f",
            ["a bc &é <p>", "d e", "f"],
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT ><!-- <p>x --><!-->a<style>p{}",
            ["a"],
        ),
        (
            "<div title='>' x=\">\">1 < 2</span></p>3</div>4<a href='",
            ["1 < 2", "3", "4"],
        ),
        ("\ufeff<svg/>a<svg><text>b</text></svg><button>c<hr>d", ["ac", "d"]),
        ("<a " * 50_000, []),
    ],
    ids=["inline", "unseen", "broken", "embedded", "unfinished"],
)
def test_parser_extracts_visible_text_blocks(page, blocks):
    assert [text for text in DomForest([page]).text if text] == blocks


def test_parser_infers_end_tags_and_tokenizes_attributes():
    forest = DomForest(["<ul><li><p>a<li>b</ul>", "c"])
    assert forest.parent == [0, 0, 1, 2, 3, 1, 5, 7, 7] and forest.end == [
        7,
        7,
        5,
        5,
        5,
        7,
        7,
        9,
        9,
    ]
    assert attribute_tokens(' href="/ad" CLASS="topMenu side_bar2" hidden') == {
        "top",
        "menu",
        "side",
        "bar",
        "hidden",
    }


def test_decode_finds_optimal_consistent_labeling():
    rng = random.Random(1)
    for _ in range(100):
        parents = [0, *(rng.randrange(node + 1) for node in range(1, 8))]
        log_odds, edges = [rng.gauss(0, 2) for _ in parents], [
            (n, p) for n, p in enumerate(parents) if n != p
        ]
        consistent_labelings = [
            labels
            for labels in itertools.product([False, True], repeat=len(parents))
            if all(
                labels[parent] == any(labels[n] for n, p in edges if p == parent)
                for _, parent in edges
            )
        ]
        assert tuple(decode(parents, log_odds)) == max(
            consistent_labelings, key=lambda labels: np.dot(labels, log_odds)
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4_000, 5))
    labels = (features[:, 0] > 0.3) ^ (features[:, 3] > 0.6)
    trees = fit_boosted_trees(
        features[:3_000], labels[:3_000], n_trees=20, depth=3, rows_per_tree=1_000
    )
    assert np.mean((trees.log_odds(features[3_000:]) > 0) == labels[3_000:]) > 0.95


def test_extracts_article_from_handwritten_layouts(spark):
    assert extract_texts(spark, LAYOUTS) == ["\n".join(ARTICLE_BLOCKS)] * len(LAYOUTS)


def test_removes_inline_ads_regardless_of_attributes(spark):
    attributes = [
        "aria-label='Advertisement'",
        "data-ad-slot=7",
        "class=paywall",
        "class=x7",
    ]
    ads = (
        f"<div {attribute}><p>Buy two, get one free.</p><a href='/b'>Order now</a></div>"
        for attribute in attributes
    )
    pages = [
        f"<nav>{NAV_LINKS}</nav><article>{BODY.replace('<p>It', f'{ad}<p>It')}</article>"
        for ad in ads
    ]
    assert extract_texts(spark, pages) == ["\n".join(ARTICLE_BLOCKS)] * len(attributes)
    assert attribute_tokens(" aria-label='Share' data-address=x") == {"share"}
    assert not attribute_tokens(" aria-label='Why we share links'")


def test_extracts_most_unseen_layouts_exactly(spark):
    pages, texts = zip(*map(labelled_page, range(10_000, 10_200)))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(extract_texts(spark, pages), texts)
            ]
        )
        > 0.9
    )


def test_handles_empty_large_and_deeply_nested_pages(spark):
    blocks = [f"{prose(seed, 30)}." for seed in range(5_000)]
    large_page = f"<nav>{NAV_LINKS}</nav><article><p>{'<p>'.join(blocks)}</article>"
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS}</nav>",
        "Just text.",
        large_page,
        f"{'<div>' * 5_000}<article>{BODY}</article>",
    ]
    assert extract_texts(spark, pages) == [
        "",
        "",
        "",
        "Just text.",
        "\n".join(blocks),
        "\n".join(ARTICLE_BLOCKS),
    ]


def test_training_learns_site_specific_class_names(spark):
    def make_example(seed):
        divs = [
            f"<div class=zorp>{prose(seed, 20)}</div>",
            f"<div class=blick>{prose(-seed - 999, 20)}</div>",
        ]
        return "".join(random.Random(seed).sample(divs, 2)), prose(seed, 20)

    rows = [*map(make_example, range(80)), (None, "x"), ("<p>x", None)]
    extractor = train_extractor(
        table(spark, "html string, text string", rows), max_pages=60
    )
    pages, texts = zip(*map(make_example, range(100, 110)))
    assert extract_texts(spark, pages, extractor) == list(texts)
    assert (
        train_extractor(table(spark, "html string, text string", []))
        is general_extractor()
    )
