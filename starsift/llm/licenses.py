"""Recognising licences in texts by the Dice coefficient over word bigrams, with built-in functions only."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import with_struct_fields
from starsift.llm.license_templates import standard_templates

MIN_DICE = 0.8

# Templates are literals in the plan, which every task receives.
MAX_TEMPLATE_BIGRAMS = 500_000

# Lines without licence wording that a licence may hold in a row: blank ones, and the names of its holders.
_MAX_GAP_LINES = 3

_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_COPYRIGHT_STATEMENT = r"^\W*(?:copyright|©)[\s(c)©]*+\d{4}.*?(?:\.\s|$|(?=all rights))"
_LINE_RANGES_TYPE = "array<struct<first: int, last: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add ``license``, ``dice``, ``licenses`` and ``matches`` to each document, replacing columns so named.

    ``templates`` are pairs of a licence and a wording of it. Text is lower-cased and stripped of punctuation and
    of copyright statements. A line looks like a licence if at least half of its word bigrams are in some template.
    Each such line, each run of them, and the whole text around them is a passage. It matches the template with
    which its set of bigrams has the greatest Dice coefficient, if that reaches ``min_dice``.

    ``matches`` has the ``license``, ``dice``, ``first_line`` and ``last_line`` of the passages that match and lie
    in no longer one that does, best first. ``license`` and ``dice`` are those of the first, and ``licenses`` are all
    that were found. Ties go to the first licence in alphabetical order, then to the earlier line. Without a match,
    as for null and empty texts, the first two are null and the lists are empty. Every row gives one row.

    Nothing is shuffled, and bigrams are compared only with templates of a size that could reach ``min_dice``.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(f"min_dice must be above 0 and at most 1, not {min_dice}")
    wordings = [
        (name, grams)
        for name, text in templates or standard_templates()
        if (grams := word_bigrams(text))
    ]
    if not 0 < sum(len(grams) for _, grams in wordings) <= MAX_TEMPLATE_BIGRAMS:
        raise ValueError(
            f"one scan takes templates with between 1 and {MAX_TEMPLATE_BIGRAMS} bigrams in all"
        )
    entries = (
        f"struct({_to_sql_literals([name])} AS license, array({_to_sql_literals(own)}) AS grams)"
        for name, own in wordings
    )
    catalogue = F.expr(f"array({', '.join(entries)})")
    known = sorted(set().union(*(grams for _, grams in wordings)))

    def only_known(grams: Column) -> Column:
        return F.filter(grams, lambda gram: gram.isin(known))

    def matches_in(lines: Column) -> Column:
        def best_match(passage: Column) -> Column:
            words = F.flatten(
                F.slice(lines, passage["first"], passage["last"] - passage["first"] + 1)
            )
            grams = F.array_distinct(_let(words, _bigrams))
            return _let(
                grams,
                lambda own: _match_best_template(
                    own, only_known(own), catalogue, min_dice, passage
                ),
            )

        return F.flatten(
            F.transform(_find_candidate_passages(lines, only_known), best_match)
        )

    return with_struct_fields(
        docs,
        _let(
            _let(_let(_words_by_line(F.col("text")), matches_in), _drop_nested_matches),
            _summarize_matches,
        ),
    )


def word_bigrams(text: str) -> set[str]:
    """The bigrams of a template, normalised as documents are."""
    lines = (
        re.sub(_COPYRIGHT_STATEMENT, "", line)
        for line in text.lower().replace("licenc", "licens").split("\n")
    )
    words = re.findall(r"[^\W_]+", "\n".join(lines))
    return {f"{first} {second}" for first, second in zip(words, words[1:])}


def _to_sql_literals(values: Iterable[str]) -> str:
    """Strings in SQL. One parsed expression is far quicker to build than a column for each value."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for value in sorted(values)
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once. Written into a lambda, it would be computed again for every element."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _words_by_line(text: Column) -> Column:
    lines = F.split(
        F.replace(
            F.lower(F.coalesce(text, F.lit(""))), F.lit("licenc"), F.lit("licens")
        ),
        "\n",
    )
    return F.transform(
        lines,
        lambda line: F.array_remove(
            F.split(
                F.regexp_replace(line, _COPYRIGHT_STATEMENT, ""), _NON_WORD_PATTERN
            ),
            "",
        ),
    )


def _bigrams(words: Column) -> Column:
    return F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, i: F.concat(words[i], F.lit(" "), word),
    )


def _find_candidate_passages(
    lines: Column, only_known: Callable[[Column], Column]
) -> Column:
    """The ``first`` and ``last`` line, counted from one, of each passage that is worth comparing."""

    def span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"))

    def number_if_like(words: Column, i: Column) -> Column:
        return F.when(
            (F.size(words) > 1)
            & (2 * F.size(only_known(_bigrams(words))) >= F.size(words) - 1),
            i + 1,
        )

    def spans(numbers: Column) -> Column:
        def ends(step: int, max_gap: int) -> Column:
            return F.filter(
                numbers,
                lambda n, i: F.coalesce(
                    F.abs(F.get(numbers, i + step) - n) > max_gap + 1, n > 0
                ),
            )

        runs = (
            F.zip_with(ends(-1, gap), ends(1, gap), span)
            for gap in (-1, 1, _MAX_GAP_LINES)
        )
        whole = F.when(
            F.size(numbers) > 0, F.array(span(F.lit(1), F.size(lines)))
        ).otherwise(F.array().cast(_LINE_RANGES_TYPE))
        return F.array_distinct(F.concat(*runs, whole))

    return _let(F.array_compact(F.transform(lines, number_if_like)), spans)


def _match_best_template(
    grams: Column, known: Column, catalogue: Column, min_dice: float, passage: Column
) -> Column:
    """A list of the passage's best match, or an empty one.

    A template shares at most its own size or the passage's number of ``known`` bigrams, whichever is less. That
    bounds the coefficient by sizes alone, and rules out templates that are too short as well as too long.
    """

    def dice(shared: Column, template: Column) -> Column:
        return 2 * shared / (F.size(grams) + F.size(template["grams"]))

    def compare(shareable: Column) -> Column:
        def scored(template: Column) -> Column:
            coefficient = dice(
                F.size(F.array_intersect(shareable, template["grams"])), template
            )
            return F.struct(
                (-coefficient).alias("demerit"),
                template["license"].alias("license"),
                passage.alias("at"),
            )

        fitting = F.filter(
            catalogue,
            lambda t: dice(F.least(F.size(shareable), F.size(t["grams"])), t)
            >= min_dice,
        )
        return F.filter(
            F.array(F.array_min(F.transform(fitting, scored))),
            lambda best: -best["demerit"] >= min_dice,
        )

    return _let(known, compare)


def _drop_nested_matches(matches: Column) -> Column:
    """The matches that no longer one contains, best first. Of one licence, the better of the two stays instead."""

    def displaces(one: Column, other: Column) -> Column:
        def contains(outer: Column, inner: Column) -> Column:
            return (
                (outer["first"] <= inner["first"])
                & (inner["last"] <= outer["last"])
                & (outer != inner)
            )

        same = one["license"] == other["license"]
        better = one["demerit"] < other["demerit"]
        return F.when(
            contains(one["at"], other["at"]),
            ~same | (one["demerit"] <= other["demerit"]),
        ).otherwise(contains(other["at"], one["at"]) & same & better)

    def survivors(long: Column) -> Column:
        def survives(match: Column) -> Column:
            rivals = F.when(
                match["at"]["first"] < match["at"]["last"], matches
            ).otherwise(long)
            return ~F.exists(rivals, lambda rival: displaces(rival, match))

        return F.sort_array(F.filter(matches, survives))

    return _let(
        F.filter(matches, lambda match: match["at"]["first"] < match["at"]["last"]),
        survivors,
    )


def _summarize_matches(matches: Column) -> Column:
    def shown(match: Column) -> Column:
        lines = (match["at"][end].alias(f"{end}_line") for end in ("first", "last"))
        return F.struct(
            match["license"].alias("license"), (-match["demerit"]).alias("dice"), *lines
        )

    best = F.get(matches, 0)
    return F.struct(
        best["license"].alias("license"),
        (-best["demerit"]).alias("dice"),
        F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
        F.transform(matches, shown).alias("matches"),
    )
