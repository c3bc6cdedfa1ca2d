"""Queries that clean, aggregate and rank the stored reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import rankings, review_quality, stats, trends
from starsift.plans.ingest import audit_cleaning
from starsift.queries.inputs import (
    LISTING_ORDER_SQL,
    POPULAR_LISTS_SQL,
    REVIEWS_SQL,
    date_text_sql,
    day_sql,
    listings_sql,
    rating_text_sql,
    load_clean_reviews,
)
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import load_table

DATED_REVIEWS_SQL = f"(SELECT *, {day_sql('review_time')} AS day FROM {REVIEWS_SQL} WHERE day IS NOT NULL)"

_STATS_AGGREGATES_SQL = f"""count(*) AS total_reviews, avg(rating) AS avg_rating, {rating_text_sql("avg(rating)")} AS rating_text,
    max(review_time) AS last_review, {date_text_sql("max(review_time)")} AS last_review_date"""


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that have a product ID, a user ID and a rating that is neither null nor NaN."""
    return load_clean_reviews(spark, data_dir)


CLEAN_REVIEWS_SQL = f"SELECT * FROM {REVIEWS_SQL}"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and data quality issues per cleaning outcome. Write rejected rows to a scratch directory."""
    return audit_cleaning(
        load_table(spark, data_dir, "reviews"), new_scratch_path(spark, "audit")
    )


CLEANING_OUTCOMES_SQL = f"""
    SELECT category,
           CASE WHEN rating IS NULL THEN 'null_rating' WHEN isnan(rating) THEN 'nan_rating'
                WHEN product_id IS NULL THEN 'null_product' WHEN user_id IS NULL THEN 'null_user'
                ELSE 'kept' END AS outcome,
           count(*) AS n_rows,
           count(*) FILTER (NOT isnan(rating) AND rating NOT IN (1, 2, 3, 4, 5)) AS off_scale,
           count(*) FILTER ({day_sql("review_time")} IS NULL) AS undated,
           count(*) FILTER (user_id = 'unknown') AS anonymous
    FROM reviews GROUP BY ALL"""


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's review count, mean rating and latest review time."""
    return stats.user_stats(load_clean_reviews(spark, data_dir))


USER_STATS_SQL = (
    f"SELECT category, user_id, {_STATS_AGGREGATES_SQL} FROM {REVIEWS_SQL} GROUP BY ALL"
)


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's review count, mean rating and latest review time, across all its titles."""
    return stats.product_stats(load_clean_reviews(spark, data_dir))


PRODUCT_STATS_SQL = f"SELECT category, product_id, {_STATS_AGGREGATES_SQL} FROM {REVIEWS_SQL} GROUP BY ALL"


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's exact user, product and review counts and its star rating histogram."""
    return stats.compute_global_stats(load_clean_reviews(spark, data_dir))


def category_stats_sql(table: str) -> str:
    """Build the SQL equivalent of ``global_stats`` for a table of cleaned reviews."""
    return f"""
    SELECT category, count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products,
           count(*) AS n_reviews,
           [count(*) FILTER (rating = 1), count(*) FILTER (rating = 2), count(*) FILTER (rating = 3),
            count(*) FILTER (rating = 4), count(*) FILTER (rating = 5)] AS rating_counts
    FROM {table} GROUP BY ALL"""


GLOBAL_STATS_SQL = category_stats_sql(REVIEWS_SQL)


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value, including values excluded from the star rating histogram."""
    return stats.rating_counts(load_clean_reviews(spark, data_dir))


RATING_VALUE_COUNTS_SQL = (
    f"SELECT category, rating, count(*) AS count FROM {REVIEWS_SQL} GROUP BY ALL"
)


def product_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean rating and rank within its category for every (product, title) pair."""
    return rankings.rank_listings(load_clean_reviews(spark, data_dir))


FULL_RANKING_SQL = (
    f"SELECT * REPLACE (rank::BIGINT AS rank) FROM {listings_sql(REVIEWS_SQL)}"
)


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's ten top-rated products among those with at least ten reviews."""
    return rankings.popular_products(load_clean_reviews(spark, data_dir))


POPULAR_PRODUCTS_SQL = f"SELECT * FROM {POPULAR_LISTS_SQL}"


def popular_products_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popular products ranking as of the end of each year."""
    return trends.rank_popular_products_by_year(load_clean_reviews(spark, data_dir))


POPULAR_PRODUCTS_BY_YEAR_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY category, year ORDER BY {LISTING_ORDER_SQL})::INT AS rank
    FROM (SELECT category, year, product_id, title, count(*) AS total_reviews, avg(rating) AS avg_rating
          FROM {DATED_REVIEWS_SQL}
          JOIN (SELECT DISTINCT category, year(day)::INT AS year FROM {DATED_REVIEWS_SQL}) USING (category)
          WHERE year(day) <= year GROUP BY ALL HAVING count(*) >= 10)
    QUALIFY rank <= 10"""


def monthly_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly review count and mean rating, with running totals."""
    return trends.compute_monthly_product_ratings(load_clean_reviews(spark, data_dir))


MONTHLY_PRODUCT_RATINGS_SQL = f"""
    SELECT category, product_id, month, n_reviews, stars / n_reviews AS avg_rating,
           (sum(n_reviews) OVER so_far)::BIGINT AS total_reviews,
           sum(stars) OVER so_far / sum(n_reviews) OVER so_far AS running_avg_rating
    FROM (SELECT category, product_id, date_trunc('month', day)::DATE AS month, count(*) AS n_reviews,
                 sum(rating) AS stars
          FROM {DATED_REVIEWS_SQL} GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY category, product_id ORDER BY month)"""


def repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who rated a product more than once. Every such rating affects the mean ratings and the model."""
    return review_quality.find_repeat_ratings(load_clean_reviews(spark, data_dir))


REPEAT_RATINGS_SQL = f"""
    SELECT category, user_id, product_id, count(*) AS n_ratings, min(rating) AS min_rating,
           max(rating) AS max_rating, min(review_time) AS first_time, max(review_time) AS last_time,
           count(*) / sum(count(*)) OVER (PARTITION BY category, product_id) AS product_share
    FROM {REVIEWS_SQL} GROUP BY category, user_id, product_id QUALIFY n_ratings > 1"""


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review voted most helpful for each product, including ties."""
    return review_quality.most_helpful_reviews(load_clean_reviews(spark, data_dir))


MOST_HELPFUL_REVIEWS_SQL = f"""
    SELECT category, product_id, user_id, rating, review_time, review_summary,
           TRY_CAST(split_part(helpfulness, '/', 1) AS INT) AS helpful_votes,
           TRY_CAST(split_part(helpfulness, '/', 2) AS INT) AS total_votes
    FROM {REVIEWS_SQL}
    WHERE regexp_full_match(helpfulness, '[0-9]{{1,9}}/[0-9]{{1,9}}') AND helpful_votes BETWEEN 1 AND total_votes
    QUALIFY rank() OVER (PARTITION BY category, product_id ORDER BY helpful_votes DESC, total_votes) = 1"""
