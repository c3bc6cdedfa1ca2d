"""Queries that produce the downloadable reports and the dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import rating_label
from starsift.operators.histories import product_reviews, user_history
from starsift.operators.rankings import top_products
from starsift.operators.selection import exclude_products
from starsift.plans import downloads, pages, reports
from starsift.plans.models import train_and_save
from starsift.queries.inputs import (
    POPULAR_LISTS_SQL,
    REVIEWS_SQL,
    date_text_sql,
    csv_round_trip_sql,
    listings_sql,
    load_stored_model,
    rating_text_sql,
    load_clean_reviews,
)
from starsift.queries.ratings import GLOBAL_STATS_SQL
from starsift.queries.stored_model import DECODED_RECOMMENDATIONS_SQL
from starsift.schema import PRODUCT, USER
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import load_table

LISTINGS_SQL = listings_sql(REVIEWS_SQL)

SELECTED_ENTITIES_SQL = r"""(
    SELECT view_id, page, category, IF(is_label, parts.id, NULL) AS id, IF(is_label, parts.name, NULL) AS name
    FROM (SELECT *, regexp_full_match(label, '(?s).* \([^()]*\)') AS is_label,
                 regexp_extract(label, '(?s)^(.*) \(([^()]*)\)$', ['name', 'id']) AS parts
          FROM page_views))"""

USER_HISTORIES_SQL = f"""
    SELECT category, user_id,
           rank() OVER (PARTITION BY category, user_id ORDER BY review_time DESC NULLS LAST) AS position,
           product_id, title, rating, helpfulness, review_summary, review_time,
           {date_text_sql("review_time")} AS date
    FROM {REVIEWS_SQL}"""

PRODUCT_REVIEWS_SQL = f"""
    SELECT category, product_id,
           rank() OVER (PARTITION BY category, product_id ORDER BY review_time DESC NULLS LAST) AS position,
           user_name, rating, helpfulness, review_summary, review_text, review_time,
           {date_text_sql("review_time")} AS date
    FROM {REVIEWS_SQL}"""


def export_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's reviews, newest first and with formatted dates, and read the export back."""
    return reports.write_user_histories(
        load_clean_reviews(spark, data_dir), new_scratch_path(spark, "user_histories")
    )


EXPORTED_USER_HISTORIES_SQL = csv_round_trip_sql(
    USER_HISTORIES_SQL,
    "user_id",
    "product_id",
    "title",
    "helpfulness",
    "review_summary",
)


def export_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each product's reviews with their full text, newest first, and read the export back."""
    return reports.write_product_reviews(
        load_clean_reviews(spark, data_dir), new_scratch_path(spark, "product_reviews")
    )


EXPORTED_PRODUCT_REVIEWS_SQL = csv_round_trip_sql(
    PRODUCT_REVIEWS_SQL,
    "product_id",
    "user_name",
    "helpfulness",
    "review_summary",
    "review_text",
)


def export_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten top-rated other products in each product's category, and read the export back."""
    return reports.write_similar_products(
        load_clean_reviews(spark, data_dir), new_scratch_path(spark, "similar_products")
    )


SIMILAR_PRODUCTS_SQL = f"""
    SELECT category, anchor_id, row_number() OVER (PARTITION BY category, anchor_id ORDER BY place)::INT AS rank,
           product_id, title, total_reviews, avg_rating
    FROM (SELECT DISTINCT category, product_id AS anchor_id FROM {REVIEWS_SQL})
    JOIN (SELECT * RENAME (rank AS place) FROM {LISTINGS_SQL}) USING (category)
    WHERE anchor_id != product_id QUALIFY rank <= 10"""

EXPORTED_SIMILAR_PRODUCTS_SQL = csv_round_trip_sql(
    SIMILAR_PRODUCTS_SQL, "anchor_id", "product_id", "title"
)


def export_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each category's 1-5 star rating histogram, read it back and add chart labels."""
    buckets = reports.write_rating_distribution(
        load_clean_reviews(spark, data_dir), new_scratch_path(spark, "histogram")
    )
    return buckets.withColumn("rating_label", rating_label(F.col("rating")))


RATING_DISTRIBUTION_SQL = f"""
    SELECT category, stars::INT AS rating, count(*) FILTER (r.rating = stars) AS count,
           stars::VARCHAR AS rating_label
    FROM {REVIEWS_SQL} r, range(1, 6) AS buckets(stars) GROUP BY category, stars"""


def export_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each category's ten top-rated products, with no minimum review count, and read the export back."""
    return reports.write_top_products(
        load_clean_reviews(spark, data_dir), new_scratch_path(spark, "top_products")
    )


EXPORTED_TOP_PRODUCTS_SQL = csv_round_trip_sql(
    f"SELECT * FROM {LISTINGS_SQL} WHERE rank <= 10", "product_id", "title"
)


def export_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export up to 10,000 full review records per category, and read the export back."""
    return reports.write_review_sample(
        load_clean_reviews(spark, data_dir), new_scratch_path(spark, "review_sample")
    )


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, export each user's top ten products with titles and scores, and return the stored rows."""
    output_dir = new_scratch_path(spark, "recommendations")
    return reports.keep_recommendations(
        train_and_save(load_clean_reviews(spark, data_dir), f"{output_dir}/model"),
        output_dir,
    )


def publish_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven reports in one resumable run and return a manifest of row counts."""
    return reports.publish_reports(
        load_clean_reviews(spark, data_dir), new_scratch_path(spark, "published")
    )


MANIFEST_SQL = f"""
    SELECT category, report, n_rows::BIGINT AS n_rows FROM (
        UNPIVOT (
            SELECT category, n_reviews AS user_histories, n_reviews AS product_reviews,
                   least(n_reviews, 10000) AS review_sample, 5 AS rating_distribution,
                   least(n_listings, 10) AS top_products, coalesce(n_similar, 0) AS similar_products,
                   n_users * least(n_products, 10) AS recommendations
            FROM ({GLOBAL_STATS_SQL})
            JOIN (SELECT category, count(*) AS n_listings FROM {LISTINGS_SQL} GROUP BY ALL) USING (category)
            LEFT JOIN (SELECT category, count(*) AS n_similar FROM ({SIMILAR_PRODUCTS_SQL}) GROUP BY ALL)
                USING (category))
        ON COLUMNS(* EXCLUDE (category)) INTO NAME report VALUE n_rows)"""


def user_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics for each user page view, and write the histories and recommendations as CSV."""
    views = load_table(spark, data_dir, "page_views")
    return pages.user_pages(
        views,
        load_clean_reviews(spark, data_dir),
        new_scratch_path(spark, "user_pages"),
    )


USER_PAGES_SQL = f"""
    SELECT view_id, v.category, id AS user_id, name AS user_name, count(rating) AS total_reviews,
           coalesce(avg(rating), 0) AS avg_rating, {rating_text_sql("avg(rating)")} AS rating_text,
           {date_text_sql("max(review_time)")} AS last_review_date
    FROM {SELECTED_ENTITIES_SQL} v LEFT JOIN {REVIEWS_SQL} r ON r.category = v.category AND r.user_id = v.id
    WHERE page = 'user' GROUP BY view_id, v.category, id, name"""


def user_pages_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored-model recommendations per user page view, with the reason they are personalised, fallback or empty."""
    views = load_table(spark, data_dir, "page_views")
    output_dir = new_scratch_path(spark, "user_pages")
    return pages.build_user_page_recommendations(
        views,
        load_clean_reviews(spark, data_dir),
        load_stored_model(spark, data_dir),
        output_dir,
    )


USER_PAGE_RECOMMENDATIONS_SQL = f"""
    WITH viewed AS (
        SELECT view_id, v.category, user_id, total_reviews,
               IF(total_reviews = 0, 'no_reviews', IF(side IS NULL, 'not_in_model', 'personal')) AS outcome
        FROM ({USER_PAGES_SQL}) v
        LEFT JOIN saved_factors u ON u.category = v.category AND side = 'user' AND entity_id = user_id),
    entries AS (
        SELECT view_id, rank, product_id, title, score
        FROM viewed JOIN ({DECODED_RECOMMENDATIONS_SQL}) USING (category, user_id) WHERE outcome = 'personal'
        UNION ALL SELECT view_id, rank, product_id, title, avg_rating
        FROM viewed JOIN {POPULAR_LISTS_SQL} USING (category) WHERE outcome != 'personal')
    SELECT * REPLACE (coalesce(rank, 0) AS rank) FROM viewed LEFT JOIN entries USING (view_id)"""


def export_page_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write separate download files for each viewed user and product, and return the manifest without paths."""
    views = load_table(spark, data_dir, "page_views")
    output_dir = new_scratch_path(spark, "downloads")
    return downloads.export_downloads(
        views,
        load_clean_reviews(spark, data_dir),
        load_stored_model(spark, data_dir),
        output_dir,
    ).drop("path")


DOWNLOAD_MANIFEST_SQL = f"""
    WITH users AS (SELECT DISTINCT category, id AS user_id FROM {SELECTED_ENTITIES_SQL} WHERE page = 'user'),
    products AS (SELECT DISTINCT category, id AS product_id FROM {SELECTED_ENTITIES_SQL} WHERE page = 'product'),
    lines (category, entity_id, value, report, header) AS (
        SELECT category, user_id, rating::DOUBLE, 'historique',
               'product_id,title,rating,helpfulness,review_summary,review_time,date'
        FROM users JOIN {REVIEWS_SQL} USING (category, user_id)
        UNION ALL SELECT category, user_id, score, 'recommandations', 'product_id,title,score'
        FROM users JOIN ({DECODED_RECOMMENDATIONS_SQL}) USING (category, user_id)
        SEMI JOIN {REVIEWS_SQL} USING (category, user_id)
        UNION ALL SELECT category, product_id, rating, 'produit',
               'user_name,rating,helpfulness,review_summary,review_text,review_time,date'
        FROM products JOIN {REVIEWS_SQL} USING (category, product_id)
        UNION ALL SELECT category, p.product_id, avg_rating, 'similaires', 'product_id,title,total_reviews,avg_rating'
        FROM products p JOIN {LISTINGS_SQL} l USING (category) WHERE l.product_id != p.product_id
        QUALIFY row_number() OVER (PARTITION BY category, p.product_id ORDER BY rank) <= 10)
    SELECT category, report, entity_id, report || '_' || entity_id || '_' || category || '.csv' AS download_name,
           header, count(*) AS n_rows, sum(value) AS value_sum
    FROM lines GROUP BY ALL"""


def product_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics and similar products for each product page view, and write the downloads as CSV."""
    views = load_table(spark, data_dir, "page_views")
    return pages.product_pages(
        views,
        load_clean_reviews(spark, data_dir),
        new_scratch_path(spark, "product_pages"),
    )


PRODUCT_PAGES_SQL = f"""
    SELECT view_id, v.category, id AS product_id, name AS title, count(rating) AS total_reviews,
           avg(rating) AS avg_rating, {rating_text_sql("avg(rating)")} AS rating_text,
           {date_text_sql("max(review_time)")} AS last_review_date,
           (SELECT coalesce(list(l.product_id ORDER BY l.rank)[:10], []) FROM {LISTINGS_SQL} l
            WHERE l.category = v.category AND l.product_id != v.id) AS similar_ids
    FROM {SELECTED_ENTITIES_SQL} v LEFT JOIN {REVIEWS_SQL} r ON r.category = v.category AND r.product_id = v.id
    WHERE page = 'product' GROUP BY view_id, v.category, id, name"""


def global_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's overview page (counts, histogram and top products), and write the downloads as CSV."""
    return pages.overview_pages(
        load_clean_reviews(spark, data_dir), new_scratch_path(spark, "overview_pages")
    )


OVERVIEW_PAGES_SQL = f"""
    SELECT * FROM ({GLOBAL_STATS_SQL})
    JOIN (SELECT category, list(product_id ORDER BY rank)[:10] AS top_product_ids FROM {LISTINGS_SQL} GROUP BY ALL)
        USING (category)"""


def viewed_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review history of each user whose page has been viewed."""
    viewed_users = pages.parse_selected_entities(
        load_table(spark, data_dir, "page_views"), USER
    )
    return user_history(load_clean_reviews(spark, data_dir), viewed_users)


VIEWED_USER_HISTORIES_SQL = f"""
    SELECT * FROM ({USER_HISTORIES_SQL}) h
    SEMI JOIN {SELECTED_ENTITIES_SQL} v ON page = 'user' AND v.category = h.category AND v.id = h.user_id"""


def viewed_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews of each product whose page has been viewed."""
    viewed_products = pages.parse_selected_entities(
        load_table(spark, data_dir, "page_views"), PRODUCT
    )
    return product_reviews(load_clean_reviews(spark, data_dir), viewed_products)


VIEWED_PRODUCT_REVIEWS_SQL = f"""
    SELECT * FROM ({PRODUCT_REVIEWS_SQL}) r
    SEMI JOIN {SELECTED_ENTITIES_SQL} v ON page = 'product' AND v.category = r.category AND v.id = r.product_id"""


def overlooked_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's ten top-rated products with no page views, as candidates for promotion."""
    viewed_products = pages.parse_selected_entities(
        load_table(spark, data_dir, "page_views"), PRODUCT
    )
    return top_products(
        exclude_products(load_clean_reviews(spark, data_dir), viewed_products)
    )


UNVIEWED_REVIEWS_SQL = f"""(
    SELECT * FROM {REVIEWS_SQL} r
    ANTI JOIN {SELECTED_ENTITIES_SQL} v ON page = 'product' AND v.category = r.category AND v.id = r.product_id)"""

OVERLOOKED_TOP_PRODUCTS_SQL = (
    f"SELECT * FROM {listings_sql(UNVIEWED_REVIEWS_SQL)} WHERE rank <= 10"
)
