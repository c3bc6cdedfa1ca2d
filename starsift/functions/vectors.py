"""Arithmetic on factor vectors stored as array columns, always in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    """Return the dot product of two array columns; null if either is null."""
    return F.expr(dot_sql(left, right))


def dot_sql(left: str, right: str) -> str:
    """Return ``dot`` as a SQL expression, for use inside a SQL lambda."""
    return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (sum, x) -> sum + x)"


def norm(vector: str) -> Column:
    """Return the L2 norm of an array column."""
    return F.sqrt(dot(vector, vector))
