"""Batch jobs that compute the content and downloads of the three dashboard pages for all page views at once.

Each job writes its downloads as CSV under ``out`` and returns the summary metrics.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import parse_label, round_score
from starsift.model.serving import Recommender, recommend_with_fallback
from starsift.operators.indexes import MODEL_SOURCE
from starsift.operators.rankings import (
    AlternativeListings,
    collect_listings_per_category,
    top_products,
)
from starsift.operators.stats import attach_stats, compute_global_stats
from starsift.parallel import run_concurrently
from starsift.plans import reports
from starsift.plans.models import with_model_or_without
from starsift.schema import PRODUCT, STARS, USER, Side
from starsift.sources.exports import export_csv, export_small_csv
from starsift.sources.scratch import materialize

_SUMMARY_COLUMNS = ["total_reviews", "avg_rating", "rating_text", "last_review_date"]


def parse_selected_entities(page_views: DataFrame, side: Side) -> DataFrame:
    """Filter to user or product page views and parse the entity ID and name from the selected label."""
    views = page_views.filter(F.col("page") == side.name).withColumn(
        "picked", parse_label(F.col("label"))
    )
    return views.selectExpr(
        "view_id",
        "category",
        f"picked.id AS {side.id_column}",
        f"picked.name AS {side.name_column}",
    )


def get_viewed_entities(page_views: DataFrame, side: Side) -> DataFrame:
    """Return the distinct (category, ID) keys of the users or products whose page was viewed."""
    return materialize(
        parse_selected_entities(page_views, side).select(side.key).dropna().distinct()
    )


def user_pages(
    page_views: DataFrame, reviews: DataFrame, out: str, model_path: str | None = None
) -> DataFrame:
    """Return user statistics for each user page view, and write each viewed user's history and recommendations.

    Recommendations come from the model saved at ``model_path``; a model is trained only if no path is given.
    Per-category model failure reasons are written to ``<out>/model_failures``.
    """
    spark = reviews.sparkSession
    views = parse_selected_entities(page_views, USER)
    viewed_users = get_viewed_entities(page_views, USER)

    def write_recommendations(model: DataFrame | None) -> DataFrame:
        return reports.write_user_lists(
            recommend_with_fallback(model, reviews, viewed_users),
            f"{out}/recommendations",
        )

    def write_histories() -> DataFrame:
        view_stats = materialize(
            attach_stats(views, reviews, USER).select(*views.columns, *_SUMMARY_COLUMNS)
        )
        review_counts = view_stats.select(*USER.key, "total_reviews").distinct()
        reports.write_user_histories(
            reviews, f"{out}/user_histories", viewed_users, review_counts
        )
        return view_stats

    training_data = None if model_path else reviews
    steps = (
        partial(
            with_model_or_without,
            spark,
            model_path or f"{out}/model",
            write_recommendations,
            out,
            training_data,
        ),
        write_histories,
    )
    _, view_stats = run_concurrently(spark, steps)
    return view_stats


def build_user_page_recommendations(
    page_views: DataFrame, reviews: DataFrame, model: DataFrame, out: str
) -> DataFrame:
    """Return the recommendations and their ``outcome`` for each user page view, using a stored model.

    The outcomes ``no_reviews`` and ``not_in_model`` fall back to popular products; otherwise the outcome is
    ``personal``. An empty list is represented by a single row with rank 0. Also writes each viewed user's
    statistics, history and recommendations.
    """
    views = materialize(
        attach_stats(parse_selected_entities(page_views, USER), reviews, USER)
    )
    viewed_users = materialize(
        views.select(*USER.key, *_SUMMARY_COLUMNS).dropna(subset=USER.key).distinct()
    )
    recommender = Recommender.prepare(
        model, reviews, viewed_users.filter("total_reviews > 0")
    )
    outcome_sql = f"IF(source = '{MODEL_SOURCE}', 'personal', IF(total_reviews = 0, 'no_reviews', 'not_in_model'))"
    exploded = recommender.lists_for(views).selectExpr(
        "*", f"{outcome_sql} AS outcome", "explode_outer(entries) AS entry"
    )
    score = F.when(
        F.col("source") == MODEL_SOURCE, round_score(F.col("entry.score"))
    ).otherwise(F.col("entry.score"))
    view_recs = materialize(
        exploded.select(
            "view_id",
            F.expr("coalesce(entry.rank, 0) AS rank"),
            *USER.key,
            "total_reviews",
            "outcome",
            "entry.product_id",
            "entry.title",
            score.alias("score"),
        )
    )

    user_recs = view_recs.filter("rank > 0 AND user_id IS NOT NULL").select(
        *USER.key, "rank", "product_id", "title", "score"
    )
    steps = (
        partial(export_csv, viewed_users, f"{out}/user_stats"),
        partial(
            reports.write_user_histories, reviews, f"{out}/user_histories", viewed_users
        ),
        partial(
            reports.write_user_lists, user_recs.distinct(), f"{out}/recommendations"
        ),
    )
    run_concurrently(reviews.sparkSession, steps)
    return view_recs


def product_pages(page_views: DataFrame, reviews: DataFrame, out: str) -> DataFrame:
    """Return statistics and similar products per product page view, and write the reviews and similar products."""
    views = parse_selected_entities(page_views, PRODUCT)
    viewed_products = get_viewed_entities(page_views, PRODUCT)

    def write_similar_products() -> DataFrame:
        alternatives = AlternativeListings(reviews)
        reports.write_anchor_lists(
            alternatives.list_for(viewed_products), f"{out}/similar_products"
        )
        return alternatives.attach_to(views)

    steps = (
        write_similar_products,
        partial(
            reports.write_product_reviews,
            reviews,
            f"{out}/product_reviews",
            viewed_products,
        ),
    )
    views_with_alternatives, _ = run_concurrently(reviews.sparkSession, steps)
    return attach_stats(views_with_alternatives, reviews, PRODUCT).selectExpr(
        *views.columns, *_SUMMARY_COLUMNS, "alternatives.product_id AS similar_ids"
    )


def overview_pages(reviews: DataFrame, out: str) -> DataFrame:
    """Return each category's counts, rating histogram and top products.

    Also writes the histogram, the top products and a sample of reviews.
    """

    def write_histogram() -> DataFrame:
        stats = materialize(compute_global_stats(reviews))
        buckets = stats.withColumn("rating", F.lit(list(STARS))).selectExpr(
            "category", "inline(arrays_zip(rating, rating_counts)) AS (rating, count)"
        )
        export_small_csv(buckets, f"{out}/rating_distribution", ["rating"])
        return stats

    def write_top_products() -> DataFrame:
        top_listings = materialize(top_products(reviews))
        export_small_csv(top_listings, f"{out}/top_products", ["rank"])
        return collect_listings_per_category(top_listings, "best").selectExpr(
            "category", "best.product_id AS top_product_ids"
        )

    steps = (
        write_histogram,
        write_top_products,
        partial(reports.write_review_sample, reviews, f"{out}/review_sample"),
    )
    stats, top_product_ids, _ = run_concurrently(reviews.sparkSession, steps)
    return stats.join(top_product_ids, "category")
