"""Review quality signals: repeat ratings and helpfulness votes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import join_lookup
from starsift.schema import PRODUCT

# Helpful votes and total votes, as in "2/3".
_VOTES_PATTERN = r"\A[0-9]{1,9}/[0-9]{1,9}\z"


def find_repeat_ratings(reviews: DataFrame) -> DataFrame:
    """Return the user-product pairs with more than one rating, and their share of the product's reviews."""
    pair_stats = reviews.groupBy("category", "user_id", "product_id").agg(
        F.count("*").alias("n_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("review_time").alias("first_time"),
        F.max("review_time").alias("last_time"),
    )
    joined_df = join_lookup(
        pair_stats.filter("n_ratings > 1"),
        reviews.groupBy(PRODUCT.key).count(),
        PRODUCT.key,
    )
    return joined_df.selectExpr(
        *pair_stats.columns, "n_ratings / count AS product_share"
    )


def with_vote_counts(reviews: DataFrame) -> DataFrame:
    """Parse ``helpfulness`` into ``helpful_votes`` and ``total_votes``, dropping rows where it is malformed."""
    helpful_votes, total_votes = (
        F.substring_index("helpfulness", "/", index).try_cast("int")
        for index in (1, -1)
    )
    valid_df = reviews.filter(F.col("helpfulness").rlike(_VOTES_PATTERN))
    return valid_df.withColumns(
        {"helpful_votes": helpful_votes, "total_votes": total_votes}
    )


def most_helpful_reviews(reviews: DataFrame) -> DataFrame:
    """Return each product's reviews with the most helpful votes and, among those, the fewest total votes.

    A review needs at least one helpful vote, and all ties are returned. Both counts are packed into
    one score, so a ``max`` aggregate finds the top reviews without sorting each product's reviews.
    """
    scored_df = with_vote_counts(reviews).filter(
        "helpful_votes BETWEEN 1 AND total_votes"
    )
    scored_df = scored_df.withColumn(
        "merit", F.expr("shiftleft(bigint(helpful_votes), 32) - total_votes")
    )
    max_scores = scored_df.groupBy(PRODUCT.key).agg(F.max("merit").alias("merit"))
    return join_lookup(scored_df, max_scores, [*PRODUCT.key, "merit"], "semi").select(
        *PRODUCT.key,
        "user_id",
        "rating",
        "review_time",
        "review_summary",
        "helpful_votes",
        "total_votes",
    )
