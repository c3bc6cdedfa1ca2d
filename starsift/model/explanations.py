"""Explain each recommendation with the most similar product in the user's review history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.vectors import dot_sql, norm
from starsift.model.matching import COSINE_DECIMALS
from starsift.operators.chunks import collect_chunks
from starsift.operators.joins import join_lookup
from starsift.operators.selection import select_side
from starsift.schema import PRODUCT, USER
from starsift.sources.scratch import materialize


def explain_lists(
    recommendations: DataFrame, model: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return ``because_id``, ``similarity`` and ``own_rating`` for each user's ``rank`` and ``product_id``.

    ``because_id`` is the other product reviewed by the user with the highest cosine similarity to the recommended
    one, with ties broken by id, and ``own_rating`` is the user's mean rating of it. All three columns are null if
    there is no such product. Zero vectors never match.

    Each recommendation is joined to its user's history in small chunks and reduced to the best match per chunk. This
    keeps the work linear in the number of reviews, avoids a row per comparison, and limits skew by spreading a very
    active user's history across tasks.
    """
    vectors = (
        select_side(model, PRODUCT, "factors")
        .withColumn("length", norm("factors"))
        .filter("length > 0")
    )
    entries = materialize(
        join_lookup(
            recommendations.select(*USER.key, "rank", "product_id"),
            vectors,
            PRODUCT.key,
            "left",
        )
    )
    user_ratings = reviews.groupBy(*USER.key, "product_id").agg(
        F.avg("rating").alias("own_rating")
    )
    history = materialize(join_lookup(user_ratings, vectors, PRODUCT.key))

    joined_chunks = join_lookup(
        collect_chunks(history, USER.key, "product_id"),
        entries.filter("length > 0"),
        USER.key,
    )
    similarity_sql = f"{dot_sql('factors', 'own.factors')} / (length * own.length)"
    candidate_sql = f"struct(own.product_id AS because_id, {similarity_sql} AS similarity, own.own_rating AS own_rating)"
    candidates_sql = f"transform(filter(chunk, own -> own.product_id != product_id), own -> {candidate_sql})"
    sort_key_sql = f"struct(-rint(c.similarity * 1e{COSINE_DECIMALS}) AS demerit, c.because_id, c.similarity, c.own_rating)"
    best_match_sql = f"array_min(transform({candidates_sql}, c -> {sort_key_sql}))"
    entry_key = [*USER.key, "rank", "product_id"]
    chunk_matches = joined_chunks.selectExpr(
        *entry_key, f"{best_match_sql} AS reason"
    ).union(entries.selectExpr(*entry_key, "NULL"))
    best_matches = chunk_matches.groupBy(entry_key).agg(F.min("reason").alias("reason"))
    return best_matches.select(
        *entry_key, "reason.because_id", "reason.similarity", "reason.own_rating"
    )
