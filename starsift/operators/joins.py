"""Join helpers for skewed or nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.sources.scratch import materialize_with_metrics, stored_bytes

MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_BYTES = 8 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a summary table and add a broadcast hint if it is within the row and byte limits.

    Intended for tables with one narrow row per category, file or block. Their few keys each match many rows of the
    large table, so a broadcast join is preferable. A table over either limit falls back to a shuffle join.
    """
    materialized_df, (n_rows,) = materialize_with_metrics(df, F.count("*"))
    return hint_if_small(materialized_df, n_rows)


def hint_if_small(materialized_df: DataFrame, n_rows: int) -> DataFrame:
    """Like ``broadcast_if_small``, for a table that is already materialized and counted."""
    is_small = (
        n_rows <= MAX_BROADCAST_ROWS
        and stored_bytes(materialized_df) <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(materialized_df) if is_small else materialized_df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Adaptive query execution (AQE) splits a hot key across tasks, but not if the join shares its partitioning with
    an upstream or downstream aggregate. Adding a hash to the join keys gives the join its own partitioning and a
    numeric sort key. A lookup table that turns out to be small is still broadcast.
    """
    df, lookup_df = (
        input_df.withColumn("key_hash", F.xxhash64(*keys))
        for input_df in (df, lookup_df)
    )
    return df.join(lookup_df, ["key_hash", *keys], how).drop("key_hash")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left_df``."""
    key_aliases = {key: f"other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
