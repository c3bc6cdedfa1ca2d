"""Queries that build a stored table from the reviews, merge the feed into it and return the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.plans.upkeep import (
    CurrentNames,
    IdIndexes,
    LatestRatings,
    ProductStatistics,
)
from starsift.queries.inputs import (
    REVIEWS_AND_DELIVERIES_SQL,
    load_clean_reviews,
    explode_by_side_sql,
)
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import load_table


def merge_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return the latest rating per user and product, marked as kept, updated or inserted."""
    return _build_and_merge(
        LatestRatings(spark, new_scratch_path(spark, "latest_ratings")), spark, data_dir
    )


LATEST_RATINGS_SQL = f"""
    SELECT category, user_id, product_id, rating, review_time, delivery_id,
           CASE WHEN bool_and(delivery_id IS NOT NULL) OVER pair THEN 'inserted'
                WHEN delivery_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS change
    FROM {REVIEWS_AND_DELIVERIES_SQL}
    WINDOW pair AS (PARTITION BY category, user_id, product_id)
    QUALIFY row_number() OVER (pair ORDER BY review_time DESC NULLS LAST, delivery_id DESC NULLS LAST,
                                             rating DESC) = 1"""


def refresh_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update product statistics from the feed, in two batches split at the median ``sent_at``."""
    statistics = ProductStatistics(spark, new_scratch_path(spark, "product_stats"))
    statistics.build(load_clean_reviews(spark, data_dir))
    feed = load_table(spark, data_dir, "review_feed")
    sent_micros = F.unix_micros("sent_at")
    (median_micros,) = feed.agg(F.percentile_approx(sent_micros, 0.5)).first()
    statistics.merge(feed.filter(sent_micros <= median_micros), "earlier")
    statistics.merge(feed.filter(sent_micros > median_micros), "later")
    return statistics.read()


REFRESHED_PRODUCT_STATS_SQL = f"""
    SELECT category, product_id, count(*) AS total_reviews, avg(rating) AS avg_rating,
           max(review_time) AS last_review, count(delivery_id) AS new_reviews
    FROM {REVIEWS_AND_DELIVERIES_SQL} GROUP BY ALL"""


def extend_id_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign model indexes to the feed's new users and products, leaving existing indexes unchanged."""
    return _build_and_merge(
        IdIndexes(spark, new_scratch_path(spark, "id_indexes")), spark, data_dir
    )


EXTENDED_INDEXES_SQL = f"""
    SELECT category, side, entity_id, n_old = 0 AS is_new,
           (row_number() OVER (PARTITION BY category, side
                               ORDER BY n_old DESC, IF(n_old = 0, n_all, 0) DESC, entity_id) - 1)::INT AS model_index
    FROM (SELECT category, side, entity_id, count(*) FILTER (delivery_id IS NULL) AS n_old, count(*) AS n_all
          FROM {explode_by_side_sql(REVIEWS_AND_DELIVERIES_SQL)} GROUP BY ALL)"""


def merge_current_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current user names and product titles after applying the renames in the feed."""
    return _build_and_merge(
        CurrentNames(spark, new_scratch_path(spark, "names")), spark, data_dir
    )


CURRENT_NAMES_SQL = f"""
    SELECT category, side, entity_id,
           first(name ORDER BY review_time DESC NULLS LAST, name) FILTER (name IS NOT NULL) AS name,
           max(review_time) FILTER (name IS NOT NULL) AS name_time, count(DISTINCT name) AS n_names
    FROM {explode_by_side_sql(REVIEWS_AND_DELIVERIES_SQL)} GROUP BY category, side, entity_id"""


def _build_and_merge(
    table: LatestRatings | IdIndexes | CurrentNames, spark: SparkSession, data_dir: str
) -> DataFrame:
    table.build(load_clean_reviews(spark, data_dir))
    table.merge(load_table(spark, data_dir, "review_feed"), "feed")
    return table.read()
