"""Rating trends over time. Reviews without a valid date are excluded, and all dates are in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import is_valid_unix_time, to_utc_date
from starsift.operators.joins import broadcast_if_small
from starsift.operators.rankings import (
    LIST_LENGTH,
    LISTING_KEY,
    POPULAR_MIN_REVIEWS,
    get_top_listings,
)
from starsift.schema import PRODUCT


def with_review_day(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with a valid timestamp and add its UTC date as ``day``."""
    unix_time = F.col("review_time")
    return reviews.filter(is_valid_unix_time(unix_time)).withColumn(
        "day", to_utc_date(unix_time)
    )


def compute_monthly_product_ratings(reviews: DataFrame) -> DataFrame:
    """Compute each product's monthly and cumulative review count and mean rating, for months with reviews."""
    monthly_totals = _compute_running_totals(
        reviews, PRODUCT.key, "month", F.trunc("day", "month")
    )
    return monthly_totals.selectExpr(
        *PRODUCT.key,
        "month",
        "n_reviews",
        "stars / n_reviews AS avg_rating",
        "total_reviews",
        "total_stars / total_reviews AS running_avg_rating",
    )


def rank_popular_products_by_year(
    reviews: DataFrame, k: int = LIST_LENGTH, min_reviews: int = POPULAR_MIN_REVIEWS
) -> DataFrame:
    """Compute the ``popular_products`` ranking as of the end of each year in which the category has reviews.

    A listing's running totals stay valid until its next year with reviews, so they are forward-filled over
    only the intervening years in which the category has reviews.
    """
    next_year = F.lead("year").over(Window.partitionBy(LISTING_KEY).orderBy("year"))
    totals = _compute_running_totals(
        reviews, LISTING_KEY, "year", F.year("day")
    ).withColumn("next_year", next_year)
    category_years = (
        with_review_day(reviews)
        .groupBy("category")
        .agg(F.expr("collect_set(year(day)) AS years"))
    )
    eligible = totals.filter(f"total_reviews >= {min_reviews}")
    yearly_snapshots = eligible.join(
        broadcast_if_small(category_years), "category"
    ).selectExpr(
        *LISTING_KEY,
        "explode(filter(years, y -> y >= year AND (next_year IS NULL OR y < next_year))) AS year",
        "total_reviews",
        "total_stars / total_reviews AS avg_rating",
    )
    return get_top_listings(yearly_snapshots, k, per=("category", "year"))


def _compute_running_totals(
    reviews: DataFrame, key_columns: list[str], period_name: str, period_expr: Column
) -> DataFrame:
    """Compute per-period and cumulative totals by key, pre-aggregating so the window has one row per period."""
    period_totals = (
        with_review_day(reviews)
        .groupBy(*key_columns, period_expr.alias(period_name))
        .agg(F.count("*").alias("n_reviews"), F.sum("rating").alias("stars"))
    )
    running_window = Window.partitionBy(key_columns).orderBy(period_name)
    return period_totals.withColumns(
        {
            "total_reviews": F.sum("n_reviews").over(running_window),
            "total_stars": F.sum("stars").over(running_window),
        }
    )
