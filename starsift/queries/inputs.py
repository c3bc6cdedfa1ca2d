"""Shared query inputs: loaders for DataFrames and raw files, and SQL fragments for the reference queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.cleaning import clean_deliveries, clean_reviews
from starsift.sources.archive import restore_csv_files, restore_dumps
from starsift.sources.layout import RawFiles
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import load_table


def load_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the reviews in ``data_dir``."""
    return clean_reviews(load_table(spark, data_dir, "reviews"))


def load_clean_deliveries(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load, clean and deduplicate the deliveries in the review feed."""
    return clean_deliveries(load_table(spark, data_dir, "review_feed"), *columns)


def load_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved model factors."""
    return load_table(spark, data_dir, "saved_factors")


def restore_dump_files(spark: SparkSession, data_dir: str) -> RawFiles:
    """Restore the archived dumps as text files in a scratch directory."""
    return restore_dumps(
        load_table(spark, data_dir, "dump_lines"), new_scratch_path(spark, "dumps")
    )


def csv_files_in(spark: SparkSession, data_dir: str) -> RawFiles:
    """Restore the archived CSV files to a scratch directory."""
    return restore_csv_files(
        load_table(spark, data_dir, "csv_lines"), new_scratch_path(spark, "csv")
    )


def clean_sql(table: str) -> str:
    """Build a subquery that selects the valid rows from a table of raw reviews."""
    return f"""(
    SELECT * REPLACE (rating::FLOAT AS rating) FROM {table}
    WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND NOT isnan(rating))"""


def explode_by_side_sql(table: str) -> str:
    """Build a subquery that emits two rows per review, one for its user and one for its product."""
    return f"""(
    SELECT 'user' AS side, user_id AS entity_id, user_name AS name, * FROM {table}
    UNION ALL SELECT 'product', product_id, title, * FROM {table})"""


def day_sql(unix_time: str) -> str:
    """Build an expression that converts a Unix timestamp to a UTC date, or null if it is invalid."""
    return f"""CASE WHEN {unix_time} != 0 AND {unix_time} BETWEEN -62135596800 AND 253402300799
    THEN DATE '1970-01-01' + floor({unix_time} / 86400)::INT END"""


def date_text_sql(unix_time: str) -> str:
    """Build an expression that formats a Unix timestamp as a display date."""
    return f"coalesce(strftime({day_sql(unix_time)}, '%d/%m/%Y'), 'N/A')"


def rating_text_sql(avg_rating: str) -> str:
    """Build an expression that formats a mean rating for display."""
    return f"CASE WHEN {avg_rating} != 0 THEN printf('%.1f/5', {avg_rating}) ELSE 'N/A' END"


def listings_sql(table: str, min_reviews: int = 1) -> str:
    """Build a subquery that ranks the listings with at least ``min_reviews`` in a table of cleaned reviews."""
    return f"""(
    SELECT category, row_number() OVER (PARTITION BY category ORDER BY {LISTING_ORDER_SQL})::INT AS rank,
           product_id, title, total_reviews, avg_rating
    FROM (SELECT category, product_id, title, count(*) AS total_reviews, avg(rating) AS avg_rating
          FROM {table} GROUP BY ALL HAVING count(*) >= {min_reviews}))"""


def csv_round_trip_sql(query: str, *text_columns: str) -> str:
    """Wrap a query to simulate a CSV round trip, which converts empty strings to null."""
    replacements = ", ".join(
        f"nullif({column}, '') AS {column}" for column in text_columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM ({query})"


LISTING_ORDER_SQL = "avg_rating DESC, total_reviews DESC, product_id, title NULLS LAST"
REVIEWS_SQL = clean_sql("reviews")
DELIVERIES_SQL = clean_sql("(SELECT DISTINCT * FROM review_feed)")
REVIEWS_AND_DELIVERIES_SQL = (
    f"(SELECT * FROM {REVIEWS_SQL} UNION ALL BY NAME SELECT * FROM {DELIVERIES_SQL})"
)
POPULAR_LISTS_SQL = f"(SELECT * FROM {listings_sql(REVIEWS_SQL, 10)} WHERE rank <= 10)"

INDEXES_SQL = f"""(
    SELECT category, side, entity_id, count(*) AS n_ratings,
           (row_number() OVER (PARTITION BY category, side ORDER BY count(*) DESC, entity_id) - 1)::INT AS model_index
    FROM {explode_by_side_sql(REVIEWS_SQL)} GROUP BY category, side, entity_id)"""

ALL_SCORES_SQL = """(
    SELECT u.category, u.entity_id AS user_id, p.entity_id AS product_id,
           list_dot_product(u.factors::DOUBLE[], p.factors::DOUBLE[]) AS score
    FROM saved_factors u JOIN saved_factors p ON u.category = p.category
    WHERE u.side = 'user' AND p.side = 'product')"""

TOP_RECOMMENDATIONS_SQL = f"""(
    SELECT *, row_number() OVER (PARTITION BY category, user_id ORDER BY score DESC, product_id)::INT AS rank
    FROM {ALL_SCORES_SQL} QUALIFY rank <= 10)"""
