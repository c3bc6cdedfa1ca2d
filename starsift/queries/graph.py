"""Queries on the bipartite user-product graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import co_reviews, graph
from starsift.queries.inputs import REVIEWS_SQL, load_clean_reviews

EDGES_SQL = f"(SELECT DISTINCT category, user_id, product_id FROM {REVIEWS_SQL})"


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten other products that share the most reviewers with it."""
    return co_reviews.co_reviewed_products(load_clean_reviews(spark, data_dir))


CO_REVIEWED_PRODUCTS_SQL = f"""
    WITH links AS (
        SELECT *, count(*) OVER (PARTITION BY category, product_id) AS n_users
        FROM {EDGES_SQL} WHERE user_id != 'unknown')
    SELECT *, row_number() OVER (PARTITION BY category, anchor_id ORDER BY shared_users DESC, product_id)::INT AS rank
    FROM (SELECT category, a.product_id AS anchor_id, b.product_id, count(*) AS shared_users,
                 count(*) / (max(a.n_users + b.n_users) - count(*)) AS overlap
          FROM links a JOIN links b USING (category, user_id) WHERE a.product_id != b.product_id GROUP BY ALL)
    QUALIFY rank <= 10"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the rating graph. Scores across components are not meaningful."""
    return graph.connected_components(load_clean_reviews(spark, data_dir))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the rating graph: users and products with enough edges for reliable recommendations."""
    return graph.compute_k_core(load_clean_reviews(spark, data_dir))
