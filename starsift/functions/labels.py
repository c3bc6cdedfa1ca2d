"""Display formatting for entity labels, ratings and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"

_LABEL_PATTERN = r"(?s)\A(.*) \(([^()]*)\)\z"


def entity_label(name: Column, entity_id: Column) -> Column:
    """Format an entity as ``name (id)``; null if the name is null."""
    return F.concat(name, F.lit(" ("), entity_id, F.lit(")"))


def parse_label(label: Column) -> Column:
    """Parse an ``entity_label`` string into ``struct<name, id>``; null if it does not match the format.

    The id is taken from the last parentheses, because names such as ``Bolt (M6)`` contain their own.
    """
    name, entity_id = (
        F.regexp_extract(label, _LABEL_PATTERN, group) for group in (1, 2)
    )
    return F.when(
        label.rlike(_LABEL_PATTERN), F.struct(name.alias("name"), entity_id.alias("id"))
    )


def format_rating(mean: Column) -> Column:
    """Format a mean rating as ``4.2/5``, or ``N/A`` if it is null or 0.

    ``format_number`` applies half-even rounding to the exact binary value; ``round`` and ``bround`` do not.
    """
    formatted = F.call_function("format_number", mean, F.lit("0.0"))
    return F.when(mean != 0, F.concat(formatted, F.lit("/5"))).otherwise(NOT_AVAILABLE)


def rating_label(stars: Column) -> Column:
    """Format a rating histogram bucket as an integer string."""
    return stars.try_cast("int").cast("string")


def round_score(score: Column) -> Column:
    """Round a score to two decimals using half-even rounding."""
    return F.rint(score.cast("double") * 100) / 100
