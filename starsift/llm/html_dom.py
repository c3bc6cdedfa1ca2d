"""Fault-tolerant HTML parsing of a batch of pages into a flat DOM forest of block elements and text nodes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

ROOT, TEXT = "#root", "#text"

# HTML tags grouped by layout and parsing behavior. All other tags are inline, except for custom elements.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Every alternative can match to the end of the page, so unterminated markup is never rescanned.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS | _NON_PROSE_TAGS
}
_IDENTIFIER_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_SHORT_LABEL = re.compile(
    r"""(?:^|\s)aria-label\s*=\s*["'](\w+(?: \w+)?)["']""", re.IGNORECASE
)
_MARKER_ATTRIBUTE_PATTERNS = {
    "hidden": re.compile(
        r"(?:^|\s)hidden(?![\w-])|display:\s*none|aria-hidden=.?true", re.IGNORECASE
    ),
    "ad": re.compile(
        r"(?:^|\s)data-ad(?:-?(?:client|slot|unit))?(?![\w-])", re.IGNORECASE
    ),
}
_TOKEN = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])|[A-Z][a-z]")


class DomForest:
    """DOM nodes in document order. Node ``i``'s subtree is the range ``[i, end[i])``, and text nodes are leaves."""

    def __init__(self, pages: Iterable[str]) -> None:
        self.tag: list[str] = []
        self.attributes: list[str] = []
        self.text: list[str] = []
        self.parent: list[int] = []
        self.end: list[int] = []
        self.link_chars: list[int] = []
        self.controls: list[int] = []
        for page in pages:
            _PageParser(self).parse(page)

    def add(
        self,
        parent: int | None,
        tag: str,
        attributes: str = "",
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a leaf node and return its index. A root node is its own parent."""
        node = len(self.tag)
        self.tag.append(tag)
        self.attributes.append(attributes)
        self.text.append(text)
        self.parent.append(node if parent is None else parent)
        self.end.append(node + 1)
        self.link_chars.append(link_chars)
        self.controls.append(0)
        return node


def attribute_tokens(attributes: str) -> set[str]:
    """Tokenize class, id, role, itemprop and short aria-label values, adding ``hidden`` or ``ad`` if so marked."""
    values = _IDENTIFIER_ATTRIBUTE.findall(attributes) + _SHORT_LABEL.findall(
        attributes
    )
    tokens = {token.lower() for value in values for token in _TOKEN.findall(value)}
    return tokens | {
        token
        for token, pattern in _MARKER_ATTRIBUTE_PATTERNS.items()
        if pattern.search(attributes)
    }


class _PageParser:
    def __init__(self, forest: DomForest) -> None:
        self.forest = forest
        self.open = [forest.add(None, ROOT)]
        self.open_tags = Counter()
        self.run: list[str] = []
        self.run_attributes, self.link_chars = "", 0
        self.in_link = self.after_break = False

    def parse(self, page: str) -> None:
        pos = int(page.startswith("\ufeff"))
        unclosed_tags = set()
        while markup := _MARKUP.search(page, pos):
            if markup.start() > pos:
                self._add_text(page[pos : markup.start()])
            closing_slash, tag, attributes = markup.groups("")
            pos, tag = markup.end(), tag.lower()
            if tag in _BLOCK_TAGS or "-" in tag:
                self._end_run()
                if closing_slash:
                    self._close(tag)
                elif tag != "hr":
                    self._open(tag, attributes)
            elif closing_slash:
                self.in_link &= tag != "a"
            else:
                self._open_inline(tag, attributes)
                if (
                    tag in _END_TAGS
                    and tag not in unclosed_tags
                    and not attributes.endswith("/")
                ):
                    if end_tag := _END_TAGS[tag].search(page, pos):
                        pos = end_tag.end()
                    else:
                        unclosed_tags.add(tag)
                        pos = len(page) if tag in _RAW_TEXT_TAGS else pos
        self._add_text(page[pos:])
        self._end_run()
        while self.open:
            self._pop()

    def _add_text(self, raw_text: str) -> None:
        if self.run or raw_text.strip():
            self.run.append(unescape(raw_text))
            self.link_chars += len(raw_text.strip()) if self.in_link else 0
            self.after_break &= raw_text.isspace()

    def _end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            wrapper_attributes = (
                self.run_attributes
                if sum(not part.isspace() for part in self.run) == 1
                else ""
            )
            self.forest.add(
                self.open[-1],
                TEXT,
                wrapper_attributes,
                text,
                min(self.link_chars, len(text)),
            )
        self.run, self.run_attributes, self.link_chars = [], "", 0

    def _open_inline(self, tag: str, attributes: str) -> None:
        """Handle an inline start tag. A single ``<br>`` is whitespace; two in a row end the text block."""
        if tag == "br":
            if self.after_break:
                self._end_run()
            self._add_text(" ")
            self.after_break = True
        elif tag in _FORM_CONTROL_TAGS:
            self.forest.controls[self.open[-1]] += 1
        elif tag in ("a", "ins", "small", "span"):
            self.in_link |= tag == "a" and "href" in attributes.lower()
            if not self.run and not self.run_attributes and tag != "a":
                self.run_attributes = attributes

    def _open(self, tag: str, attributes: str) -> None:
        while (
            current_tag := self.forest.tag[self.open[-1]]
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        self.open.append(self.forest.add(self.open[-1], tag, attributes))
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost matching element and its unclosed descendants. Unmatched end tags are ignored."""
        n_open = self.open_tags[tag]
        while n_open and self.open_tags[tag] == n_open:
            self._pop()

    def _pop(self) -> None:
        node = self.open.pop()
        self.forest.end[node] = len(self.forest.tag)
        self.open_tags[self.forest.tag[node]] -= 1
        self.in_link = False
