"""Queries that score with, extend and evaluate a previously trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.model import evaluation, scoring
from starsift.model.explanations import explain_lists
from starsift.model.fold_in import fold_in_users
from starsift.queries.inputs import (
    ALL_SCORES_SQL,
    TOP_RECOMMENDATIONS_SQL,
    DELIVERIES_SQL,
    REVIEWS_SQL,
    load_clean_deliveries,
    load_stored_model,
    load_clean_reviews,
)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten products with titles and rounded scores, then drop those with no reviews."""
    recommendations = scoring.top_products(load_stored_model(spark, data_dir))
    return scoring.decode_recommendations(
        recommendations, scoring.build_catalogue(load_clean_reviews(spark, data_dir))
    )


DECODED_RECOMMENDATIONS_SQL = f"""
    SELECT category, user_id, rank, product_id, title, round_even(score * 100, 0) / 100 AS score
    FROM {TOP_RECOMMENDATIONS_SQL}
    JOIN (SELECT category, product_id, min(title) AS title FROM {REVIEWS_SQL} GROUP BY ALL)
        USING (category, product_id)"""


def recommend_unrated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten products among those they have not reviewed."""
    return scoring.top_products(
        load_stored_model(spark, data_dir), rated=load_clean_reviews(spark, data_dir)
    )


TOP_UNRATED_PRODUCTS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY category, user_id ORDER BY score DESC, product_id)::INT AS rank
    FROM {ALL_SCORES_SQL} ANTI JOIN {REVIEWS_SQL} USING (category, user_id, product_id) QUALIFY rank <= 10"""


def best_users_for_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the highest predicted rating for each product."""
    return scoring.top_users(load_stored_model(spark, data_dir))


TOP_USERS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY category, product_id ORDER BY score DESC, user_id)::INT AS rank
    FROM {ALL_SCORES_SQL} QUALIFY rank <= 10"""


def nearest_products_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten nearest neighbours by cosine similarity of their factor vectors."""
    return scoring.nearest_products(load_stored_model(spark, data_dir))


NEAREST_PRODUCTS_SQL = """
    WITH products AS (
        SELECT category, entity_id, factors::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS length
        FROM saved_factors WHERE side = 'product' AND length > 0)
    SELECT *, row_number() OVER (PARTITION BY category, anchor_id
                                 ORDER BY round(similarity, 9) DESC, product_id)::INT AS rank
    FROM (SELECT category, a.entity_id AS anchor_id, b.entity_id AS product_id,
                 list_dot_product(a.v, b.v) / (a.length * b.length) AS similarity
          FROM products a JOIN products b USING (category) WHERE a.entity_id != b.entity_id)
    QUALIFY rank <= 10"""


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten recommendations, each with the most similar product the user has reviewed."""
    model = load_stored_model(spark, data_dir)
    return explain_lists(
        scoring.top_products(model), model, load_clean_reviews(spark, data_dir)
    )


EXPLAINED_RECOMMENDATIONS_SQL = f"""
    WITH products AS (
        SELECT category, entity_id, factors::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS length
        FROM saved_factors WHERE side = 'product' AND length > 0),
    reasons AS (
        SELECT l.category, l.user_id, rank, because_id,
               list_dot_product(a.v, b.v) / (a.length * b.length) AS similarity, own_rating
        FROM {TOP_RECOMMENDATIONS_SQL} l
        JOIN (SELECT category, user_id, product_id AS because_id, avg(rating) AS own_rating
              FROM {REVIEWS_SQL} GROUP BY ALL) USING (category, user_id)
        JOIN products a ON a.category = l.category AND a.entity_id = product_id
        JOIN products b ON b.category = l.category AND b.entity_id = because_id
        WHERE because_id != product_id
        QUALIFY row_number() OVER (PARTITION BY l.category, l.user_id, rank
                                   ORDER BY round(similarity, 9) DESC, because_id) = 1)
    SELECT * EXCLUDE (score) FROM {TOP_RECOMMENDATIONS_SQL} LEFT JOIN reasons USING (category, user_id, rank)"""


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top ten, using the products recommended to a sample of users as candidates."""
    return scoring.approximate_top_products(load_stored_model(spark, data_dir))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-ten lists that include each product or rank it first, to measure catalogue coverage."""
    return evaluation.product_exposure(
        load_stored_model(spark, data_dir), load_clean_reviews(spark, data_dir)
    )


EXPOSURE_SQL = f"""
    SELECT category, product_id, coalesce(n_lists, 0) AS n_lists, coalesce(n_first, 0) AS n_first,
           coalesce(n_lists, 0) / n_users AS list_share, coalesce(total_reviews, 0) AS total_reviews
    FROM (SELECT category, entity_id AS product_id FROM saved_factors WHERE side = 'product')
    LEFT JOIN (SELECT category, product_id, count(*) AS n_lists, count(*) FILTER (rank = 1) AS n_first
               FROM {TOP_RECOMMENDATIONS_SQL} GROUP BY ALL) USING (category, product_id)
    LEFT JOIN (SELECT category, product_id, count(*) AS total_reviews FROM {REVIEWS_SQL} GROUP BY ALL)
        USING (category, product_id)
    LEFT JOIN (SELECT category, count(*) AS n_users FROM saved_factors WHERE side = 'user' GROUP BY ALL)
        USING (category)"""


def saved_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's daily scoring coverage and prediction error (RMSE and MAE) on the feed."""
    deliveries = load_clean_deliveries(
        spark, data_dir, "sent_at", "user_id", "product_id", "rating"
    )
    return evaluation.daily_model_metrics(
        load_stored_model(spark, data_dir), deliveries
    )


MODEL_HEALTH_SQL = f"""
    SELECT category, day, count(*) AS n_ratings, count(*) FILTER (u IS NULL) AS cold_user,
           count(*) FILTER (p IS NULL) AS cold_product, count(error) AS n_scored,
           sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
    FROM (SELECT d.category, make_timestamp(epoch_us(sent_at))::DATE AS day, u.factors AS u, p.factors AS p,
                 list_dot_product(u.factors::DOUBLE[], p.factors::DOUBLE[]) - rating AS error
          FROM {DELIVERIES_SQL} d
          LEFT JOIN saved_factors u ON u.category = d.category AND u.side = 'user' AND u.entity_id = user_id
          LEFT JOIN saved_factors p ON p.category = d.category AND p.side = 'product' AND p.entity_id = product_id)
    GROUP BY ALL"""


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factor vectors for feed users missing from the model, keeping the product factors fixed."""
    return fold_in_users(
        load_stored_model(spark, data_dir),
        load_clean_deliveries(spark, data_dir, "user_id", "product_id", "rating"),
    )
