"""Model evaluation metrics: prediction error, precision and recall, and catalogue coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import to_utc_date
from starsift.model.scoring import top_product_lists, top_products, with_factors
from starsift.operators.graph import links
from starsift.operators.indexes import FALLBACK_SOURCE, MODEL_SOURCE
from starsift.operators.joins import broadcast_if_small, join_lookup
from starsift.operators.rankings import (
    LIST_LENGTH,
    collect_listings_per_category,
    popular_products,
)
from starsift.operators.selection import select_side
from starsift.schema import PRODUCT, USER
from starsift.sources.scratch import materialize


def prediction_error(model: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row with the number of scored ratings, the model's RMSE and the RMSE of predicting their mean."""
    return with_factors(ratings, model).agg(
        F.count("*").alias("n_scored"),
        F.stddev_pop("rating").alias("baseline_rmse"),
        _rmse().alias("rmse"),
    )


def daily_model_metrics(model: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute cold-start counts, and RMSE and MAE on the scored ratings, per category and UTC day of ``sent_at``."""
    day = to_utc_date(F.unix_seconds("sent_at")).alias("day")
    return (
        with_factors(deliveries, model, "left")
        .groupBy("category", day)
        .agg(
            F.count("*").alias("n_ratings"),
            F.expr("count_if(user_factors IS NULL) AS cold_user"),
            F.expr("count_if(product_factors IS NULL) AS cold_product"),
            F.count("prediction").alias("n_scored"),
            _rmse().alias("rmse"),
            F.expr("avg(abs(prediction - rating)) AS mae"),
        )
    )


def product_exposure(
    model: DataFrame, reviews: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """For each product in the model, count the top-``k`` lists that include it or rank it first, and its reviews."""
    list_counts = (
        top_products(model, k=k)
        .groupBy(PRODUCT.key)
        .agg(F.count("*").alias("n_lists"), F.expr("count_if(rank = 1) AS n_first"))
    )
    review_counts = reviews.groupBy(PRODUCT.key).agg(
        F.count("*").alias("total_reviews")
    )
    products = (
        select_side(model, PRODUCT)
        .join(list_counts, PRODUCT.key, "left")
        .join(review_counts, PRODUCT.key, "left")
    )
    user_counts = select_side(model, USER).groupBy("category").count()
    return (
        products.fillna(0)
        .join(broadcast_if_small(user_counts), "category", "left")
        .selectExpr(
            *PRODUCT.key,
            "n_lists",
            "n_first",
            "n_lists / count AS list_share",
            "total_reviews",
        )
    )


def count_recommendation_hits(
    model: DataFrame, reviews: DataFrame, holdout: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Count each known user's ``holdout`` products that appear in the personalised list and in the popular list.

    ``reviews`` is the model's training data and determines the popular list; ``holdout`` contains later reviews.
    Each holdout product is checked against the two top-``k`` lists, which avoids collecting all of a user's holdout
    products into one row.
    """
    recommendations = top_product_lists(model, holdout, k).selectExpr(
        *USER.key, "matches.item_id AS recommended"
    )
    recommendations = materialize(recommendations)
    popular = broadcast_if_small(
        collect_listings_per_category(popular_products(reviews, k), "popular")
    )
    holdout_with_lists = join_lookup(links(holdout), recommendations, USER.key).join(
        popular, "category", "left"
    )
    hit_counts = holdout_with_lists.groupBy(USER.key).agg(
        F.count("*").alias("n_later"),
        F.expr("int(count_if(array_contains(recommended, product_id))) AS model_hits"),
        F.expr(
            "int(count_if(array_contains(popular.product_id, product_id))) AS popular_hits"
        ),
    )
    return hit_counts.join(recommendations, USER.key).select(
        *USER.key, "n_later", "recommended", "model_hits", "popular_hits"
    )


def precision_and_recall(hits: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Compute mean precision and recall at ``k`` per category and source from ``count_recommendation_hits`` output."""
    hits_by_source = hits.selectExpr(
        "category",
        "n_later",
        f"stack(2, '{MODEL_SOURCE}', model_hits, '{FALLBACK_SOURCE}', popular_hits) AS (source, hits)",
    )
    return hits_by_source.groupBy("category", "source").agg(
        F.count("*").alias("n_users"),
        F.expr(f"avg(hits / {k}) AS precision"),
        F.expr("avg(hits / n_later) AS recall"),
    )


def _rmse() -> Column:
    return F.expr("sqrt(avg(pow(prediction - rating, 2)))")
