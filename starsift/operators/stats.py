"""Review counts and mean ratings per user, per product and per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import format_review_date
from starsift.functions.labels import format_rating, rating_label
from starsift.operators.joins import join_lookup
from starsift.operators.selection import Ids, filter_by_ids, get_requested_keys
from starsift.schema import PRODUCT, STARS, USER, Side


def aggregate_review_totals(reviews: DataFrame, side: Side) -> DataFrame:
    """Compute the review count, mean rating and latest review time per user or product. Supports streaming input."""
    return reviews.groupBy(side.key).agg(
        F.count("*").alias("total_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.max("review_time").alias("last_review"),
    )


def user_stats(reviews: DataFrame, ids: Ids | None = None) -> DataFrame:
    """Return statistics for all users or the given ones; a user with no reviews has a count and a mean of 0."""
    return _compute_entity_stats(reviews, USER, ids)


def product_stats(reviews: DataFrame, ids: Ids | None = None) -> DataFrame:
    """Return statistics for all products or the given ones; one with no reviews has a count of 0 and a null mean."""
    return _compute_entity_stats(reviews, PRODUCT, ids)


def attach_stats(df: DataFrame, reviews: DataFrame, side: Side) -> DataFrame:
    """Left join user or product statistics onto ``df``, filling in defaults for entities with no reviews."""
    joined_df = join_lookup(
        df, aggregate_review_totals(reviews, side), side.key, "left"
    )
    defaults = (
        {"total_reviews": 0, "avg_rating": 0.0}
        if side == USER
        else {"total_reviews": 0}
    )
    filled_df = joined_df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )
    return _with_display_text(filled_df)


def compute_global_stats(reviews: DataFrame) -> DataFrame:
    """Compute exact counts of users, products, reviews and reviews per star for each category, in one scan."""
    return reviews.groupBy("category").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
        F.count("*").alias("n_reviews"),
        star_counts().alias("rating_counts"),
    )


def star_counts() -> Column:
    """Return an aggregate expression for the array of row counts per whole-star rating, ignoring other ratings."""
    return F.expr(
        f"array({', '.join(f'count_if(rating = {stars})' for stars in STARS)})"
    )


def rating_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews per category and distinct rating, including fractional and out-of-range values."""
    return reviews.groupBy("category", "rating").count()


def rating_distribution(
    reviews: DataFrame, min_rating: int = STARS[0], max_rating: int = STARS[-1]
) -> DataFrame:
    """Build a histogram of the integer ratings from ``min_rating`` to ``max_rating``, including empty buckets."""
    bucket_exprs = ", ".join(
        f"struct({n} AS rating, count_if(rating = {n}) AS count)"
        for n in range(min_rating, max_rating + 1)
    )
    histograms = reviews.groupBy("category").agg(
        F.expr(f"array({bucket_exprs}) AS buckets")
    )
    exploded_df = histograms.selectExpr("category", "inline(buckets)")
    return exploded_df.withColumn("rating_label", rating_label(F.col("rating")))


def _compute_entity_stats(reviews: DataFrame, side: Side, ids: Ids | None) -> DataFrame:
    if ids is None:
        return _with_display_text(aggregate_review_totals(reviews, side))
    # A list of ids is pushed down to the scan as a filter. A DataFrame of ids is cheaper to join after aggregation.
    relevant_reviews = (
        reviews if isinstance(ids, DataFrame) else filter_by_ids(reviews, side, ids)
    )
    return attach_stats(get_requested_keys(reviews, side, ids), relevant_reviews, side)


def _with_display_text(totals: DataFrame) -> DataFrame:
    return totals.select(
        *(name for name in totals.columns if name != "last_review"),
        format_rating(F.col("avg_rating")).alias("rating_text"),
        "last_review",
        format_review_date(F.col("last_review")).alias("last_review_date"),
    )
