"""Approximate statistics from mergeable sketches. Tasks shuffle fixed-size summaries instead of ids."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.indexes import count_ratings_per_entity
from starsift.operators.selection import explode_by_side
from starsift.operators.trends import with_review_day

# 2**14 buckets give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

PERCENTILES = (25, 50, 75, 90, 99)


def approx_global_stats(reviews: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct users and products per category, with a grand total under a null category.

    A theta sketch depends only on the set of ids, so duplicates and row order do not affect the estimates.
    """
    sketches = reviews.groupBy("category").agg(
        F.count("*").alias("n_reviews"),
        F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("users"),
        F.theta_sketch_agg(F.xxhash64("product_id"), SKETCH_BITS).alias("products"),
    )
    return sketches.rollup("category").agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_BITS)).alias(
            "n_users"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("products", SKETCH_BITS)).alias(
            "n_products"
        ),
    )


def approx_monthly_users(reviews: DataFrame) -> DataFrame:
    """Estimate distinct users per month, over the trailing twelve months, and cumulatively.

    The trailing and cumulative estimates are unions of the monthly sketches, so the reviews are scanned once.
    """
    monthly_sketches = (
        with_review_day(reviews)
        .groupBy("category", F.trunc("day", "month").alias("month"))
        .agg(
            F.count("*").alias("n_reviews"),
            F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("users"),
        )
    )
    cumulative_window = Window.partitionBy("category").orderBy(
        F.expr("year(month) * 12 + month(month)")
    )
    merged_sketch = F.hll_union_agg("users")
    return monthly_sketches.select(
        "category",
        "month",
        "n_reviews",
        F.hll_sketch_estimate("users").alias("users_month"),
        F.hll_sketch_estimate(
            merged_sketch.over(cumulative_window.rangeBetween(-11, 0))
        ).alias("users_12_months"),
        F.hll_sketch_estimate(merged_sketch.over(cumulative_window)).alias(
            "users_to_date"
        ),
    )


def approx_activity_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the review count per user and per product, with a rank error of at most 0.01%."""
    quantiles = (
        count_ratings_per_entity(reviews)
        .groupBy("category", "side")
        .agg(
            F.count("*").alias("n_ids"),
            F.percentile_approx(
                "n_ratings", [p / 100 for p in percentiles], 10_000
            ).alias("n_reviews"),
        )
    )
    exploded_df = quantiles.withColumn(
        "percentile", F.lit(list(percentiles))
    ).selectExpr(
        "category", "side", "n_ids", "inline(arrays_zip(percentile, n_reviews))"
    )
    return exploded_df.select("category", "side", "percentile", "n_ids", "n_reviews")


def approx_heavy_hitters(
    reviews: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find every user and product with at least ``min_share`` of its category's reviews, in one pass.

    Counts are off by at most ``max_error`` of the category's reviews, so the result may include false positives
    with a share as low as ``min_share - 2 * max_error``.
    """
    threshold = min_share - max_error
    max_items = math.ceil(1 / (threshold - max_error))
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    n_counters = max(math.ceil(3.5 / max_error), max_items)
    frequent_items = (
        explode_by_side(reviews)
        .groupBy("category", "side")
        .agg(
            F.expr(f"approx_top_k(entity_id, {max_items}, {n_counters}) AS frequent"),
            F.count("*").alias("category_reviews"),
        )
    )
    candidates = frequent_items.selectExpr(
        "category",
        "side",
        "inline(frequent) AS (entity_id, n_reviews)",
        "category_reviews",
    )
    return candidates.filter(
        F.col("n_reviews") >= F.col("category_reviews") * threshold
    )
