"""DOM node features for the extractor: tag and token scores, subtree densities, depth, position and sibling stats."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd

from starsift.llm.html_dom import HEADING_TAGS, TEXT, DomForest, attribute_tokens

# Additive smoothing for name scores: the number of pseudo-observations, half of which contain main text.
_NAME_SMOOTHING = 8


class ForestTopology:
    """Array representation of a forest's structure, with subtree, ancestor and prefix sums."""

    def __init__(self, forest: DomForest) -> None:
        self.parent = np.array(forest.parent, np.intp)
        self.end = np.array(forest.end, np.intp)
        self.node = np.arange(len(self.parent))
        self.is_root = self.parent == self.node
        self.root = np.maximum.accumulate(np.where(self.is_root, self.node, 0))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged ancestors, including the node itself."""
        return np.cumsum(
            flags - np.bincount(self.end[flags], minlength=len(flags) + 1)[:-1]
        )

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node on the same page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]


def score_names(forest: DomForest, has_main_text: np.ndarray) -> dict[str, float]:
    """Target-encode each ``<tag>`` and attribute token, from -1 to 1, by how often its elements contain main text."""
    labels_by_name = defaultdict(list)
    for tag, attributes, is_positive in zip(
        forest.tag, forest.attributes, has_main_text.tolist()
    ):
        for name in (f"<{tag}>", *(attribute_tokens(attributes) if attributes else ())):
            labels_by_name[name].append(1 if is_positive else -1)
    return {
        name: sum(labels) / (len(labels) + _NAME_SMOOTHING)
        for name, labels in labels_by_name.items()
        if len(labels) >= _NAME_SMOOTHING
    }


def node_features(forest: DomForest, name_scores: dict[str, float]) -> np.ndarray:
    """Build a feature matrix with one row per node. A node's features depend only on its own page."""
    topology = ForestTopology(forest)
    tags = pd.Categorical(forest.tag)
    parent, root = topology.parent, topology.root

    attr_codes, unique_attrs = pd.factorize(np.array(forest.attributes, object))
    token_scores = (
        [0, *(name_scores.get(token, 0) for token in attribute_tokens(attrs))]
        for attrs in unique_attrs
    )
    min_token_score, max_token_score = np.array(
        [(min(scores), max(scores)) for scores in token_scores]
    )[attr_codes].T
    tag_score = np.array([name_scores.get(f"<{tag}>", 0) for tag in tags.categories])[
        tags.codes
    ]
    is_boilerplate_tag = tags.isin(["aside", "dialog", "footer", "form", "menu", "nav"])
    has_boilerplate_token = min_token_score < -0.6
    inherited_flags = [
        is_boilerplate_tag,
        has_boilerplate_token,
        max_token_score > 0.6,
        *(tags == tag for tag in ("article", "main", "header", "li")),
    ]
    has_no_attrs = (unique_attrs == "")[attr_codes]
    element_features = [
        tag_score,
        min_token_score,
        max_token_score,
        has_no_attrs,
        tags == "p",
        tags.isin(HEADING_TAGS),
        tags == "div",
    ]
    name_features = [
        *element_features,
        *(feature[parent] for feature in element_features),
        *map(topology.above, inherited_flags),
    ]

    is_text = tags == TEXT
    node_chars = np.array([len(text) for text in forest.text])
    node_link_chars = np.array(forest.link_chars)
    node_prose_chars = (node_chars - node_link_chars) * (
        topology.above(is_boilerplate_tag | has_boilerplate_token) == 0
    )
    chars = topology.below(node_chars)
    prose_chars = topology.below(node_prose_chars)
    n_texts = topology.below(is_text)
    link_density = _safe_ratio(topology.below(node_link_chars), chars)
    n_punctuation = topology.below(
        np.array([text.count(".") + text.count(",") for text in forest.text])
    )
    paragraph_chars = np.bincount(parent, chars * (tags == "p"), len(parent))
    n_titles = topology.below(tags == "h1")
    n_controls = topology.below(np.array(forest.controls))
    density_features = [
        *(
            is_text,
            chars,
            n_texts,
            _safe_ratio(chars, topology.end - topology.node),
            _safe_ratio(n_punctuation, chars),
            chars[root],
        ),
        *(
            _safe_ratio(paragraph_chars, chars),
            _safe_ratio(prose_chars, chars),
            _safe_ratio(chars, chars[root]),
            n_titles[root],
        ),
        topology.below(tags.isin(["article", "main"]))[root],
        _safe_ratio(
            topology.below(
                node_chars
                * (topology.above(tags.isin(["blockquote", "figure", "pre"])) > 0)
            ),
            chars,
        ),
    ]

    # A node's context is as informative as its content, so include its parent's and grandparent's metrics.
    context_metrics = [
        link_density,
        _safe_ratio(prose_chars, prose_chars[root]),
        n_titles,
        n_controls,
    ]
    context_features = [
        metric[node]
        for node in (topology.node, parent, parent[parent])
        for metric in context_metrics
    ]
    prose_before_ratio = _safe_ratio(
        topology.before(node_prose_chars), prose_chars[root]
    )
    position_features = [
        *(
            topology.above(~topology.is_root),
            topology.before(tags == "h1"),
            topology.before(np.array(forest.controls)),
        ),
        *(
            prose_before_ratio,
            prose_before_ratio + _safe_ratio(prose_chars, prose_chars[root]),
        ),
    ]

    nodes_pdf = pd.DataFrame(
        {
            "family": np.where(topology.is_root, ~parent, parent),
            "chars": chars,
            "links": link_density,
        }
    )
    sibling_groups = nodes_pdf.groupby("family")
    n_same_tag, n_same_attrs = (
        nodes_pdf.groupby(["family", key]).transform("size")
        for key in (tags.codes, attr_codes)
    )
    n_siblings = sibling_groups.transform("size")
    sibling_features = [
        *(
            sibling_groups.cumcount(),
            sibling_groups.cumcount(ascending=False),
            n_same_attrs,
        ),
        *(n_same_tag / n_siblings, n_same_attrs / n_siblings),
        *(
            _safe_ratio(chars, chars[parent]),
            _safe_ratio(chars, sibling_groups["chars"].transform("max").to_numpy()),
        ),
        *(
            sibling_groups[metric].shift(offset, fill_value=-1)
            for metric in ("chars", "links")
            for offset in (1, -1)
        ),
    ]

    # Text nodes have few siblings, so also measure how similar their enclosing elements are to their own siblings.
    similarities = [
        np.asarray(n_same_tag / n_siblings),
        np.where(has_no_attrs, 2, n_same_attrs / n_siblings),
    ]
    similarity_features = [
        similarities[1],
        *(metric[node] for node in (parent, parent[parent]) for metric in similarities),
    ]
    columns = [
        *name_features,
        *density_features,
        *context_features,
        *position_features,
        *sibling_features,
        *similarity_features,
    ]
    return np.stack([np.asarray(column, np.float32) for column in columns], axis=1)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
