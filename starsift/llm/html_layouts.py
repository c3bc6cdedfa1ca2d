"""Synthetic pages with known main text, for training an extractor when no labelled data is available.

Filler text is placed in random layouts that mimic real sites, using semantic tags, descriptive class names,
obfuscated class names or no class names at all.
"""

from __future__ import annotations

import random
import re
import string

# Maps each region kind to its semantic tags and commonly used class names.
_REGIONS = {
    "page": (
        "div",
        "page wrapper container site layout outer root app has-sidebar with-ads",
    ),
    "inner": (
        "div",
        "inner container wrapper row col box block content body text item grid section",
    ),
    "main": (
        "main",
        "main content primary main-content site-content page-content content-area",
    ),
    "article": (
        "article",
        "article post entry story hentry blog-post single news-article",
    ),
    "heading": ("header", "entry-header article-header post-title headline"),
    "prose": (
        "div",
        "article-body entry-content post-content story-text prose richtext articleBody",
    ),
    "header": (
        "header",
        "header masthead site-header topbar top-bar branding logo head",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu breadcrumb breadcrumbs pagination links tabs toolbar",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo imprint",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail secondary complementary popular trending",
    ),
    "related": (
        "aside",
        "related related-posts recommended more-stories teaser teasers read-next",
    ),
    "share": ("div", "share social sharing share-buttons tags actions tools"),
    "notice": (
        "div aside dialog",
        "cookie cookies consent notice banner alert popup modal dialog gdpr hidden paywall",
    ),
    "advert": (
        "div aside",
        "ad ads advert advertisement ad-slot adsbygoogle sponsor sponsored promo promotion",
    ),
    "form": ("form", "search login newsletter subscribe signup form respond feedback"),
    "comments": (
        "section",
        "comments comment-list comments-area discussion responses replies thread",
    ),
    "comment": ("article", "comment reply response user-comment reader-comment"),
}
_BOILERPLATE_KINDS = [
    "menu",
    "sidebar",
    "related",
    "share",
    "notice",
    "advert",
    "advert",
    "form",
]


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and its main text (one block per line)."""
    layout = _Layout(seed)
    return layout.page(), "\n".join(layout.main_text)


class _Layout(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.main_text: list[str] = []
        self.semantic, self.named = self.choice(
            [(1, 0), (1, 0.9), (0, 1), (0, 1), (0.5, 0.7), (0, 0)]
        )
        self.wordiness, self.scrambled = self.choice([6, 20, 45, 45, 80]), self.chance(
            0.6
        )
        self.marks = self.choice(
            [["", "", "", "", "", ",", "."]] * 5 + [[""] * 20 + ["."], [" |"], [""]]
        )
        self.text_class = self.choice(["", "", "", ' class="c98"'])
        self.lexicon = [
            "".join(self.choices(string.ascii_lowercase, k=self.randint(2, 9)))
            for _ in range(150)
        ]

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def label(self, max_words: int = 3) -> str:
        return " ".join(self.choices(self.lexicon, k=self.randint(1, max_words)))

    def sentences(self, typical_words: float) -> str:
        n_words = 1 + int(typical_words * self.lognormvariate(-0.2, 0.9))
        punctuation = self.choices(self.marks, k=n_words)
        return (
            " ".join(
                map(str.__add__, self.choices(self.lexicon, k=n_words), punctuation)
            ).rstrip(",.")
            + "."
        )

    def region(
        self, kind: str, inner_html: str, force_identifiable: bool = False
    ) -> str:
        tags, class_names = _REGIONS[kind]
        tag = self.choice(
            tags.split() if self.chance(self.semantic) else ["div"] * 7 + ["section"]
        )
        is_ambiguous = self.semantic == 1 and kind in ("notice", "advert", "comments")
        if (
            (force_identifiable or is_ambiguous)
            and tag in ("div", "section")
            or self.chance(self.named)
        ):
            return f'<{tag} {self.choice(["class", "class", "id"])}="{self.choice(class_names.split())}">{inner_html}</{tag}>'
        attributes = f' class="c{list(_REGIONS).index(kind)}"' if self.scrambled else ""
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def padded(self, inner_html: str) -> str:
        return (
            self.region("inner", self.padded(inner_html))
            if self.chance(0.2)
            else inner_html
        )

    def links(self, max_words: int) -> str:
        anchors = [
            f'<a href="/">{self.label(max_words)}</a>'
            for _ in range(self.randint(1, 7))
        ]
        if self.chance(0.6):
            return f"<ul><li>{'</li><li>'.join(anchors)}</li></ul>"
        return self.choice(
            [" | ".join(anchors), f"<div>{'</div><div>'.join(anchors)}</div>"]
        )

    def blurb(self, typical_words: float) -> str:
        text = self.sentences(typical_words) + (
            f' <a href="/">{self.label()}</a>' if self.chance(0.3) else ""
        )
        return self.choice(["{} ", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]).format(
            text
        )

    def comment(self) -> str:
        author_template = self.choice(
            [
                "<div>{}</div>",
                '<a href="/">{}</a> ',
                "<b>{}</b> ",
                "<h4>{}</h4>",
                "<p>{}</p>",
                "",
            ]
        )
        body = "".join(self.blurb(30) for _ in range(self.choice([1, 1, 2, 3])))
        return self.region(
            "comment", author_template.format(self.label()) + self.padded(body)
        )

    def boilerplate(self, kind: str, force_identifiable: bool = False) -> str:
        level = self.choice("2334")
        title = f"<h{level}>{self.label()}</h{level}>" if self.chance(0.6) else ""
        match kind:
            case "header":
                site_name = self.choice(
                    ["<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>", "{}"]
                ).format(self.label())
                inner_html = (
                    site_name
                    + self.blurb(6) * self.chance(0.4)
                    + self.boilerplate("menu") * self.chance(0.5)
                )
            case "menu" | "share":
                inner_html = self.links(2)
            case "footer":
                inner_html = self.links(2) * self.chance(0.4) + "".join(
                    self.blurb(14) for _ in range(self.randint(1, 2))
                )
            case "sidebar" | "related":
                teasers = (
                    f'<h4><a href="/">{self.label(8)}</a></h4>{self.blurb(18)}'
                    for _ in range(3)
                )
                inner_html = title + self.choice(
                    [
                        self.links(8),
                        self.links(3) + self.blurb(30),
                        self.blurb(30),
                        *teasers,
                    ]
                )
            case "form":
                inner_html = (
                    title
                    + self.blurb(10)
                    + f"<label>{self.label()}</label><input><button>go</button>"
                )
            case "comments":
                comments = [self.comment() for _ in range(self.randint(1, 6))]
                inner_html = title + self.choice(
                    ["".join(comments)] * 2 + [f"<ol><li>{'<li>'.join(comments)}</ol>"]
                )
            case _:
                inner_html = self.blurb(15) + "<button>ok</button>" * (
                    kind == "notice" and self.chance(0.5)
                )
        return self.region(kind, self.padded(inner_html), force_identifiable)

    def extras(self, max_regions: int, force_identifiable: bool = False) -> str:
        return "".join(
            self.boilerplate(kind, force_identifiable)
            for kind in self.sample(_BOILERPLATE_KINDS, self.randint(0, max_regions))
        )

    def interruption(self) -> str:
        """Generate in-article boilerplate, identifiable by its markup even if the class name is obfuscated."""
        if self.chance(0.4):
            promo = f'<p>{self.sentences(12)}</p><a href="/">{self.label()}</a>'
            return f'<div class="c99">{promo if self.chance(0.35) else self.sentences(12)}</div>'
        return self.boilerplate(self.choice(_BOILERPLATE_KINDS), True)

    def kept(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        words = text.split(" ")
        if len(words) > 4 and self.chance(0.2):
            start = self.randrange(len(words))
            n_linked = self.randint(1, min(len(words) // 2, 8))
            words[start : start + n_linked] = [
                f'<a href="/">{" ".join(words[start : start + n_linked])}</a>'
            ]
        return (
            f"<{tag}{self.text_class}>{' '.join(words)}</{tag}>"
            if tag
            else f"{' '.join(words)}<br><br>"
        )

    def passage(self, paragraph_tag: str) -> str:
        def render_items(tag: str, typical_words: int) -> str:
            return "".join(
                self.kept(tag, self.sentences(typical_words))
                for _ in range(self.randint(2, 4))
            )

        match self.choice(
            ["heading", "heading", "list", "quote", "code", "table", "figure"]
            + ["paragraph"] * 20
        ):
            case "heading":
                return self.kept(
                    self.choice(["h2", "h3", "h4"]), self.label(8)
                ) + self.passage(paragraph_tag)
            case "list":
                tag, item_tag = self.choice(
                    [("ul", "li"), ("ul", "li"), ("ol", "li"), ("dl", "dd")]
                )
                return f"<{tag}>{render_items(item_tag, 8)}</{tag}>"
            case "quote":
                return f"<blockquote>{self.kept(self.choice(['p', '']), self.sentences(25))}</blockquote>"
            case "code":
                return self.choice(["{}", '<div class="c97">{}</div>']).format(
                    self.kept("pre", self.sentences(20))
                )
            case "table":
                return f"<table><tr>{render_items(self.choice(['th', 'td']), 1)}</tr><tr>{render_items('td', 3)}</tr></table>"
            case "figure":
                return f"<figure><img>{self.kept('figcaption', self.sentences(8))}</figure>"
        return self.kept(
            paragraph_tag, self.sentences(self.wordiness if self.chance(0.85) else 2)
        )

    def article(self, title_outside: bool) -> str:
        title = (
            self.kept(self.choice(["h1"] * 5 + ["h2"]), self.label(12))
            if self.chance(0.85)
            else ""
        )
        title = self.region("heading", title) if title and self.chance(0.2) else title
        paragraph_tags = self.choice([["p"]] * 8 + [["div"], [""], ["p", "p", "div"]])
        has_inline_boilerplate = self.chance(0.4)
        sections = []
        for _ in range(self.choice([1, 1, 1, 2, 3])):
            passages = [self.kept(paragraph_tags[0], self.sentences(self.wordiness))]
            for _ in range(self.choice([0, 1, 3, 6, 12, 24])):
                passages.append(
                    self.interruption()
                    if has_inline_boilerplate and self.chance(0.15)
                    else ""
                )
                passages.append(self.passage(self.choice(paragraph_tags)))
            section = self.choice(["{}"] * 5 + ["<section>{}</section>"]).format(
                "".join(passages)
            )
            sections.append(
                self.region("prose", section) if self.chance(0.35) else section
            )
        trailing_boilerplate = self.boilerplate(
            self.choice(["share", "related", "comments", "footer", "advert", "form"]),
            True,
        )
        body = "".join(sections) + trailing_boilerplate * self.chance(0.25)
        kind = self.choice(["article"] * 7 + ["main"])
        return (
            title + self.region(kind, body)
            if title_outside
            else self.region(kind, title + body)
        )

    def table_page(self) -> str:
        """Generate a page with a table-based layout, using one cell per region."""

        def render_row(*regions: str) -> str:
            cells = "".join(
                re.sub(r"^<\w+(.*)</\w+>$", r"<td\1</td>", region) for region in regions
            )
            return f"<tr>{cells}</tr>"

        article = self.article(title_outside=False)
        columns = [article if self.chance(0.6) else self.region("main", article)]
        columns += map(
            self.boilerplate,
            self.sample(["menu", "menu", "sidebar"], self.randint(1, 2)),
        )
        self.shuffle(columns)
        top = render_row(self.boilerplate("header")) * self.chance(0.8) + render_row(
            self.boilerplate("menu")
        ) * self.chance(0.3)
        return f"<table>{top}{render_row(*columns)}{render_row(self.boilerplate('footer')) * self.chance(0.8)}</table>"

    def page(self) -> str:
        if self.chance(0.06):
            return self.table_page()
        if self.chance(0.05):
            tag = self.choice(["p", "p", "div", ""])
            return "".join(
                self.kept(tag, self.sentences(9)) for _ in range(self.randint(1, 3))
            )
        if self.chance(0.04):
            return (
                self.boilerplate("menu")
                + self.extras(2, True)
                + self.boilerplate("footer", not self.semantic)
            )

        article = self.padded(self.article(title_outside=self.chance(0.1)))
        content = (
            article + self.extras(1) + self.boilerplate("comments") * self.chance(0.4)
        )
        columns = [self.region("main", content) if self.chance(0.5) else content]
        columns += [self.boilerplate("sidebar")] * self.chance(0.5)
        self.shuffle(columns)
        content = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self.chance(0.08)
            else "".join(columns)
        )
        top = self.boilerplate("header") * self.chance(0.6) + self.boilerplate(
            "menu"
        ) * self.chance(0.6)
        bottom = self.extras(1) + self.boilerplate("footer") * self.chance(0.85)
        body = top + self.extras(2) + self.padded(content) + bottom
        return self.choice(
            [body, body, self.region("page", body)] * 8
            + [f"<form><input>{body}</form>"]
        )
