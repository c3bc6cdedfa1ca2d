"""Queries for indexing and searching users and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import indexes, search
from starsift.queries.inputs import (
    INDEXES_SQL,
    REVIEWS_SQL,
    date_text_sql,
    rating_text_sql,
    load_clean_reviews,
    explode_by_side_sql,
)
from starsift.schema import PRODUCT, USER
from starsift.sources.tables import load_table

DISTINCT_ENTITIES_SQL = f"""(
    SELECT DISTINCT category, side, entity_id, name, name || ' (' || entity_id || ')' AS label
    FROM {explode_by_side_sql(REVIEWS_SQL)})"""

SEARCH_HITS_SQL = f"""(
    SELECT * FROM {DISTINCT_ENTITIES_SQL} JOIN search_terms ON side = target WHERE TRY(regexp_matches(label, term, 'i')))"""


def user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table from model index to user ID, names and display labels."""
    return indexes.build_user_lookup(load_clean_reviews(spark, data_dir))


USER_LOOKUP_SQL = f"""
    SELECT category, model_index AS user_index, entity_id AS user_id, name AS user_name, label
    FROM {DISTINCT_ENTITIES_SQL} JOIN {INDEXES_SQL} USING (category, side, entity_id) WHERE side = 'user'"""


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table from model index to product ID, titles and display labels."""
    return indexes.build_product_lookup(load_clean_reviews(spark, data_dir))


PRODUCT_LOOKUP_SQL = f"""
    SELECT category, model_index AS product_index, entity_id AS product_id, name AS title, label
    FROM {DISTINCT_ENTITIES_SQL} JOIN {INDEXES_SQL} USING (category, side, entity_id) WHERE side = 'product'"""


def indexed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse rating matrix, with contiguous integer indexes for users and products."""
    return indexes.indexed_ratings(load_clean_reviews(spark, data_dir))


RATING_MATRIX_SQL = f"""
    SELECT r.category, u.model_index AS user_index, p.model_index AS product_index, rating
    FROM {REVIEWS_SQL} r
    JOIN {INDEXES_SQL} u ON u.category = r.category AND u.side = 'user' AND u.entity_id = r.user_id
    JOIN {INDEXES_SQL} p ON p.category = r.category AND p.side = 'product' AND p.entity_id = r.product_id"""


def resolve_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested user's model index and whether the model or the fallback serves the request."""
    requests = load_table(spark, data_dir, "recommend_requests").drop("requested_at")
    return indexes.resolve_users(
        requests, indexes.build_id_index(load_clean_reviews(spark, data_dir), USER)
    )


RESOLVED_USERS_SQL = f"""
    SELECT request_id, r.category, user_id, model_index AS user_index, coalesce(n_ratings, 0) AS total_reviews,
           IF(model_index IS NULL, 'popular', 'als') AS source
    FROM recommend_requests r
    LEFT JOIN {INDEXES_SQL} u ON u.category = r.category AND u.side = 'user' AND u.entity_id = r.user_id"""


def search_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose name or ID matches each saved search."""
    return search.run_saved_searches(
        load_clean_reviews(spark, data_dir),
        load_table(spark, data_dir, "search_terms"),
        USER,
    )


USER_HITS_SQL = f"""
    SELECT term_id, category, entity_id AS user_id, name AS user_name, label
    FROM {SEARCH_HITS_SQL} WHERE side = 'user'"""


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose title or ID matches each saved search."""
    return search.run_saved_searches(
        load_clean_reviews(spark, data_dir),
        load_table(spark, data_dir, "search_terms"),
        PRODUCT,
    )


PRODUCT_HITS_SQL = f"""
    SELECT term_id, category, entity_id AS product_id, name AS title, label
    FROM {SEARCH_HITS_SQL} WHERE side = 'product'"""


def search_term_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regex and literal matches for each saved search, and flag invalid patterns."""
    return search.count_hits(
        load_clean_reviews(spark, data_dir), load_table(spark, data_dir, "search_terms")
    )


HIT_COUNTS_SQL = f"""
    SELECT term_id, target, TRY(regexp_matches('', term)) IS NOT NULL AS is_valid,
           count(*) FILTER (TRY(regexp_matches(label, term, 'i'))) AS pattern_hits,
           count(*) FILTER (contains(lower(label), lower(term))) AS literal_hits
    FROM search_terms LEFT JOIN {DISTINCT_ENTITIES_SQL} ON side = target GROUP BY ALL"""


def search_product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for the ten most-reviewed matches per product search and category."""
    return search.get_product_search_stats(
        load_clean_reviews(spark, data_dir), load_table(spark, data_dir, "search_terms")
    )


PRODUCT_SEARCH_STATS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY term_id, category ORDER BY total_reviews DESC, product_id)::INT AS rank
    FROM (SELECT term_id, category, product_id, count(*) AS total_reviews, avg(rating) AS avg_rating
          FROM (SELECT DISTINCT term_id, category, product_id FROM ({PRODUCT_HITS_SQL}))
          JOIN {REVIEWS_SQL} USING (category, product_id) GROUP BY ALL)
    QUALIFY rank <= 10"""


def search_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for every user matched by each user search."""
    return search.get_user_search_stats(
        load_clean_reviews(spark, data_dir), load_table(spark, data_dir, "search_terms")
    )


USER_SEARCH_STATS_SQL = f"""
    SELECT term_id, category, user_id, count(*) AS total_reviews, avg(rating) AS avg_rating,
           {rating_text_sql("avg(rating)")} AS rating_text, {date_text_sql("max(review_time)")} AS last_review_date
    FROM (SELECT DISTINCT term_id, category, user_id FROM ({USER_HITS_SQL}))
    JOIN {REVIEWS_SQL} USING (category, user_id) GROUP BY ALL"""
