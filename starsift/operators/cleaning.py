"""Filter out invalid reviews and report why they were rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import is_valid_unix_time
from starsift.schema import ANONYMOUS_USER, STARS

OUTCOME_KEPT = "kept"


def cast_rating(reviews: DataFrame) -> DataFrame:
    """Cast ``rating`` to a 32-bit float; non-numeric text becomes null."""
    return reviews.withColumn("rating", F.expr("try_cast(rating AS float)"))


def drop_invalid_ratings(reviews: DataFrame) -> DataFrame:
    """Drop null and NaN ratings. Ratings outside the five-star scale are kept."""
    return reviews.filter("rating IS NOT NULL AND NOT isnan(rating)")


def drop_incomplete(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null product, user or rating, using predicates that can be pushed down to Parquet."""
    return reviews.filter(
        "product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL"
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Return the valid reviews used by every report and model. Duplicates are kept and text is unchanged."""
    return drop_incomplete(drop_invalid_ratings(cast_rating(reviews)))


def clean_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Clean and deduplicate the feed, returning ``delivery_id``, ``category`` and ``columns``.

    A redelivery is an exact duplicate row, so ``distinct`` is enough and can deduplicate before the shuffle.
    """
    return clean_reviews(feed).select("delivery_id", "category", *columns).distinct()


def cleaning_outcome() -> Column:
    """Return a column with the first reason why ``clean_reviews`` drops a raw review, or ``kept``."""
    return F.expr(
        f"""CASE WHEN rating IS NULL THEN 'null_rating' WHEN isnan(rating) THEN 'nan_rating'
                 WHEN product_id IS NULL THEN 'null_product' WHEN user_id IS NULL THEN 'null_user'
                 ELSE '{OUTCOME_KEPT}' END"""
    )


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Return the raw reviews that cleaning drops, unchanged, with their ``outcome``."""
    return reviews.withColumn("outcome", cleaning_outcome()).filter(
        F.col("outcome") != OUTCOME_KEPT
    )


def outcome_counts(reviews: DataFrame) -> DataFrame:
    """Count raw reviews per category and cleaning outcome, with counts of off-scale, undated and anonymous rows."""
    rating = F.col("rating")
    return reviews.groupBy("category", cleaning_outcome().alias("outcome")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.isnan(rating) & ~rating.isin(*STARS)).alias("off_scale"),
        F.count_if(~is_valid_unix_time(F.col("review_time"))).alias("undated"),
        F.count_if(F.col("user_id") == ANONYMOUS_USER).alias("anonymous"),
    )
