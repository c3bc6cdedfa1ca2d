"""Queries that train models on the reviews, then serve or evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import round_score
from starsift.model.baseline import fit_rating_biases
from starsift.model.scoring import predict_ratings
from starsift.model.store import ModelRegistry
from starsift.operators.cleaning import clean_reviews
from starsift.plans import models
from starsift.queries.inputs import (
    POPULAR_LISTS_SQL,
    load_clean_deliveries,
    load_stored_model,
    load_clean_reviews,
)
from starsift.schema import ENTITY_KEY
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import load_table


def train_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorise each category's ratings, save the model with its lookup tables and return the reloaded factors."""
    model = models.train_and_save(
        load_clean_reviews(spark, data_dir), new_scratch_path(spark, "model")
    )
    return model.select(*ENTITY_KEY, "model_index", "factors")


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train once and serve all requests: personalised recommendations for known users, popular products otherwise.

    A category that cannot be trained uses the fallback and is reported alongside the responses. Any other failure is raised.
    """
    requests = load_table(spark, data_dir, "recommend_requests")
    result = models.train_and_serve(
        requests,
        load_clean_reviews(spark, data_dir),
        new_scratch_path(spark, "serving"),
    )
    if result.model_error:
        raise result.model_error
    score = round_score(F.col("score")).alias("score")
    return result.answers.select(
        "request_id",
        "rank",
        "category",
        "user_id",
        "source",
        "product_id",
        "title",
        score,
    )


def recommend_after_model_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage by serving from an empty model path, and return each request's fallback recommendations."""
    requests = load_table(spark, data_dir, "recommend_requests")
    output_dir = new_scratch_path(spark, "serving")
    result = models.serve_requests(
        requests, load_clean_reviews(spark, data_dir), f"{output_dir}/model", output_dir
    )
    return result.answers.selectExpr(
        "request_id",
        "rank",
        "source",
        "product_id",
        "title",
        "total_reviews",
        "score AS avg_rating",
    )


FALLBACK_RECOMMENDATIONS_SQL = f"""
    SELECT request_id, rank, 'popular' AS source, product_id, title, total_reviews, avg_rating
    FROM recommend_requests JOIN {POPULAR_LISTS_SQL} USING (category)"""


def predict_feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ratings that arrive after training, for the users and products that the model has seen."""
    model = models.train_and_save(
        load_clean_reviews(spark, data_dir), new_scratch_path(spark, "model")
    )
    return predict_ratings(
        model, load_clean_deliveries(spark, data_dir, "user_id", "product_id", "rating")
    )


def evaluate_top_ten_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's hits (products they later reviewed) in the personalised and popular top-ten lists."""
    holdout_reviews = clean_reviews(load_table(spark, data_dir, "review_feed"))
    return models.evaluate_lists(
        load_clean_reviews(spark, data_dir),
        holdout_reviews,
        new_scratch_path(spark, "evaluation"),
    )


def tune_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error on reviews since 2025 for each rank and regularisation, and save the best model."""
    return models.tune(
        load_clean_reviews(spark, data_dir), new_scratch_path(spark, "model")
    )


def retrain_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the reviews and the feed, atomically replace the stored model and return the live factors."""
    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    registry.publish(load_stored_model(spark, data_dir), None, "imported")
    models.retrain(
        registry,
        load_clean_reviews(spark, data_dir),
        load_table(spark, data_dir, "review_feed"),
        "with-feed",
    )
    return registry.live_with_newcomers().select(
        *ENTITY_KEY, "n_ratings", "is_new", "factors"
    )


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user and product rating biases, each adjusted for the other."""
    return fit_rating_biases(load_clean_reviews(spark, data_dir))
