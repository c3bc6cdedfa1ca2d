"""Review summary tables and the rows to upsert into them when new reviews arrive.

Each ``get_..._changes`` function is incremental: it takes the stored rows and the new reviews, and never rereads
historical reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import join_null_safe
from starsift.operators.selection import explode_by_side
from starsift.schema import ENTITY_KEY, PRODUCT

PAIR_KEY = ["category", "user_id", "product_id"]
ENTITY_NAME_KEY = [*ENTITY_KEY, "name"]

# Orders the ratings of a user-product pair by recency. Nulls sort first, so when review times tie, a delivery
# takes precedence over a stored review with no delivery_id.
_RECENCY_ORDER = "struct(review_time, delivery_id, rating)"


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return the latest rating per user and product, breaking ties by later delivery, then higher rating."""
    if "delivery_id" not in reviews.columns:
        reviews = reviews.withColumn("delivery_id", F.lit(None).cast("bigint"))
    latest_df = reviews.groupBy(*reversed(PAIR_KEY)).agg(
        F.expr(f"max({_RECENCY_ORDER}) AS latest")
    )
    return latest_df.select(
        *PAIR_KEY, "latest.rating", "latest.review_time", "latest.delivery_id"
    )


def get_latest_rating_changes(stored_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per user-product pair, if it is newer than the stored rating or none is stored.

    ``change`` is ``inserted`` for pairs that have only been rated in deliveries, and ``updated`` otherwise.
    """
    current_df = stored_df.selectExpr(
        *PAIR_KEY, f"{_RECENCY_ORDER} AS stored", "change"
    )
    incoming_df = latest_ratings(deliveries)
    newer_df = incoming_df.join(current_df, PAIR_KEY, "left").filter(
        f"stored IS NULL OR {_RECENCY_ORDER} > stored"
    )
    return newer_df.selectExpr(
        *incoming_df.columns,
        "IF(change != 'inserted', 'updated', 'inserted') AS change",
    )


def aggregate_product_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate product statistics in a mergeable form, with the sum of ratings instead of their mean."""
    return reviews.groupBy(PRODUCT.key).agg(
        F.count("*").alias("total_reviews"),
        F.sum("rating").alias("total_stars"),
        F.max("review_time").alias("last_review"),
    )


def get_product_total_changes(stored_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return updated totals for the products in ``deliveries``; ``new_reviews`` counts delivered reviews only."""
    increments = aggregate_product_totals(deliveries).toDF(
        *PRODUCT.key, "added_reviews", "added_stars", "added_last"
    )
    return increments.join(stored_df, PRODUCT.key, "left").selectExpr(
        *PRODUCT.key,
        "added_reviews + coalesce(total_reviews, 0) AS total_reviews",
        "added_stars + coalesce(total_stars, 0) AS total_stars",
        "greatest(added_last, last_review) AS last_review",
        "added_reviews + coalesce(new_reviews, 0) AS new_reviews",
    )


def build_name_history(reviews: DataFrame) -> DataFrame:
    """Return each distinct name of each user and title of each product, with its latest review time as ``seen_at``."""
    return (
        explode_by_side(reviews, "review_time", names=True)
        .groupBy(ENTITY_NAME_KEY)
        .agg(F.max("review_time").alias("seen_at"))
    )


def get_name_history_changes(stored_df: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Return the name history rows from ``new_reviews`` that are new or more recent than the stored ones."""
    current_df = stored_df.selectExpr(*ENTITY_NAME_KEY, "struct(seen_at) AS stored")
    joined_df = join_null_safe(
        build_name_history(new_reviews), current_df, ENTITY_NAME_KEY, "left"
    )
    return joined_df.filter("stored IS NULL OR struct(seen_at) > stored").drop("stored")


def get_current_names(name_history: DataFrame) -> DataFrame:
    """Return each entity's latest name and its number of names. Ties go to the name that sorts first."""
    # Bitwise NOT reverses the timestamp order and, unlike negation, cannot overflow.
    newest_first = "struct(seen_at IS NULL AS undated, ~seen_at AS age, name, seen_at)"
    latest_df = name_history.groupBy(ENTITY_KEY).agg(
        F.expr(f"min({newest_first}) FILTER (WHERE name IS NOT NULL) AS current"),
        F.count("name").alias("n_names"),
    )
    return latest_df.selectExpr(
        *ENTITY_KEY, "current.name", "current.seen_at AS name_time", "n_names"
    )
