"""Collect each key's rows into arrays that stay small even for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import broadcast_if_small, join_lookup

CHUNK_ROWS = 2_000


def collect_chunks(df: DataFrame, key: Sequence[str], salt_column: str) -> DataFrame:
    """Collect each key's non-key columns into a ``chunk`` array. Keys with over ``CHUNK_ROWS`` rows get several.

    ``salt_column`` distinguishes the rows within a key. ``df`` is read twice, so it should be materialized.
    """
    chunk_counts = df.groupBy(*key).agg(
        F.expr(f"ceil(count(*) / {CHUNK_ROWS}) AS n_chunks")
    )
    with_chunk_counts = join_lookup(
        df, broadcast_if_small(chunk_counts.filter("n_chunks > 1")), key, "left"
    )
    salted = with_chunk_counts.withColumn(
        "piece", F.pmod(F.xxhash64(salt_column), "n_chunks")
    )
    chunk = F.collect_list(F.struct(*(name for name in df.columns if name not in key)))
    # Sorting is fastest with the highest-cardinality column first.
    return (
        salted.groupBy(*reversed(key), "piece")
        .agg(chunk.alias("chunk"))
        .select(*key, "chunk")
    )
