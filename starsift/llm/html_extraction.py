"""Main text extraction from HTML: boosted trees score each DOM node, then decoding selects a consistent subtree."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from starsift.llm.batches import to_string_list, map_column_slices
from starsift.llm.boosting import BoostedTrees, fit_boosted_trees
from starsift.llm.html_dom import DomForest
from starsift.llm.html_features import ForestTopology, node_features, score_names
from starsift.llm.html_layouts import labelled_page
from starsift.llm.tables import bounded_sample

MAX_TRAINING_PAGES = 2_000

_MAX_SLICE_BYTES = 1 << 20


class Extractor(NamedTuple):
    """Tag and attribute token scores, plus the trees that predict a node's log-odds of containing main text."""

    name_scores: dict[str, float]
    trees: BoostedTrees


def train_extractor(
    examples_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> Extractor:
    """Train an extractor on at most ``max_pages`` rows of ``html`` and its main ``text`` (one block per line).

    Rows with a null in either column are dropped. Falls back to ``general_extractor`` if no rows remain.
    """
    sample = bounded_sample(
        examples_df.select("html", "text").dropna(), max_pages
    ).collect()
    return _fit(sample) if sample else general_extractor()


@cache
def general_extractor() -> Extractor:
    """Return a general-purpose extractor trained on synthetic pages. It is deterministic across sessions."""
    return _fit(map(labelled_page, range(MAX_TRAINING_PAGES)))


def main_text(html: Column | str, extractor: Extractor) -> Column:
    """Extract a page's main text, removing menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. Null, empty and boilerplate-only pages return an empty string. Malformed markup is repaired
    much as in a browser, and nodes tied between keeping and dropping are dropped. No shuffle is required.
    """

    def extract(pages: pa.Array) -> pa.Array:
        forest = DomForest(to_string_list(pages))
        keep_mask = decode(
            forest.parent,
            extractor.trees.log_odds(
                node_features(forest, extractor.name_scores)
            ).tolist(),
        )
        page_blocks: list[list[str]] = []
        for node, (parent, text, keep) in enumerate(
            zip(forest.parent, forest.text, keep_mask)
        ):
            if parent == node:
                page_blocks.append([])
            elif keep and text:
                page_blocks[-1].append(text)
        return pa.array(map("\n".join, page_blocks), pa.string())

    return map_column_slices(html, extract, "string", _MAX_SLICE_BYTES)


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return a mask of the most likely set of nodes to keep, subject to tree constraints.

    A kept node's parent must be kept, and a kept non-leaf node must have at least one kept child. Parents must
    precede their children, and roots are their own parents. Gains are summed bottom-up, then nodes selected top-down.
    """
    gain = list(log_odds)
    best_child = [None] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] is not None:
            gain[node] += min(gain[best_child[node]], 0)
        if (parent := parents[node]) != node:
            gain[parent] += max(gain[node], 0)
            if best_child[parent] is None or gain[node] >= gain[best_child[parent]]:
                best_child[parent] = node

    keep_mask: list[bool] = []
    for node, parent in enumerate(parents):
        keep_mask.append(
            (parent == node or keep_mask[parent])
            and (gain[node] > 0 or best_child[parent] == node)
        )
    return keep_mask


def _fit(examples: Iterable[tuple[str, str]]) -> Extractor:
    pages, texts = zip(*examples)
    forest = DomForest(pages)
    main_blocks = [
        {" ".join(line.split()) for line in text.split("\n")} - {""} for text in texts
    ]
    topology = ForestTopology(forest)
    is_main = [
        text in main_blocks[page]
        for text, page in zip(forest.text, np.cumsum(topology.is_root) - 1)
    ]
    has_main_text = topology.below(np.array(is_main)) > 0
    name_scores = score_names(forest, has_main_text)
    return Extractor(
        name_scores,
        fit_boosted_trees(node_features(forest, name_scores), has_main_text),
    )
