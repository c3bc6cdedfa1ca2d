"""Dense integer indexes for users and products, stored as tables to scale to billions of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import entity_label
from starsift.operators.joins import broadcast_if_small, join_lookup
from starsift.operators.ordering import add_row_numbers
from starsift.operators.search import get_distinct_entities
from starsift.operators.selection import to_entity_rows, explode_by_side, select_side
from starsift.schema import ENTITY_KEY, PRODUCT, SIDES, USER, Side

MODEL_SOURCE = "als"
FALLBACK_SOURCE = "popular"

_INDEX_GROUP_KEY = ["category", "side"]


def index_order() -> list[Column]:
    """Return the sort order for assigning indexes: most ratings first, with ties broken by id."""
    return [F.desc("n_ratings"), F.asc("entity_id")]


def cast_to_index(position_expr: str) -> Column:
    """Cast a SQL expression to the 32-bit integer that models require, raising an error on overflow."""
    return F.expr(
        f"coalesce(try_cast({position_expr} AS int), raise_error('too many ids for 32-bit indexes'))"
    )


def count_ratings_per_entity(reviews: DataFrame) -> DataFrame:
    """Count the ratings of every user and product as ``n_ratings``."""
    return (
        explode_by_side(reviews)
        .groupBy(ENTITY_KEY)
        .agg(F.count("*").alias("n_ratings"))
    )


def assign_model_indexes(totals: DataFrame) -> DataFrame:
    """Add a contiguous, 0-based ``model_index`` per category and side to the ``count_ratings_per_entity`` output."""
    numbered_df = add_row_numbers(totals, index_order(), model_index=_INDEX_GROUP_KEY)
    return numbered_df.withColumn("model_index", cast_to_index("model_index"))


def build_id_index(reviews: DataFrame, side: Side) -> DataFrame:
    """Return the index and ``n_ratings`` of each user or each product."""
    totals = to_entity_rows(
        reviews.groupBy(side.key).count(), side, "count AS n_ratings"
    )
    return select_side(
        assign_model_indexes(totals),
        side,
        f"model_index AS {side.index_column}",
        "n_ratings",
    )


def build_user_lookup(reviews: DataFrame) -> DataFrame:
    """Build the index-to-user lookup table, with one labelled row per distinct name of each user."""
    return _build_lookup(reviews, USER)


def build_product_lookup(reviews: DataFrame) -> DataFrame:
    """Build the index-to-product lookup table, with one labelled row per distinct title of each product."""
    return _build_lookup(reviews, PRODUCT)


def indexed_ratings(reviews: DataFrame) -> DataFrame:
    """Return the sparse rating matrix, with one ``user_index, product_index, rating`` row per review."""
    indexes = assign_model_indexes(count_ratings_per_entity(reviews))
    for side in SIDES:
        reviews = join_lookup(
            reviews,
            select_side(indexes, side, f"model_index AS {side.index_column}"),
            side.key,
        )
    return reviews.select("category", "user_index", "product_index", "rating")


def resolve_users(requests: DataFrame, user_indexes: DataFrame) -> DataFrame:
    """Add ``user_index``, the user's ``total_reviews`` and the recommendation ``source`` to each request."""
    return join_lookup(requests, user_indexes, USER.key, "left").selectExpr(
        *requests.columns,
        "user_index",
        "coalesce(n_ratings, 0) AS total_reviews",
        f"nvl2(user_index, '{MODEL_SOURCE}', '{FALLBACK_SOURCE}') AS source",
    )


def assign_new_indexes(indexes: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Index the ids in ``new_reviews`` that are missing from ``indexes``, continuing the sequence without gaps."""
    new_entities = assign_model_indexes(
        count_ratings_per_entity(new_reviews).join(indexes, ENTITY_KEY, "anti")
    )
    offsets = indexes.groupBy(_INDEX_GROUP_KEY).agg(
        F.expr("max(model_index) + 1L AS taken")
    )
    return new_entities.join(
        broadcast_if_small(offsets), _INDEX_GROUP_KEY, "left"
    ).select(
        *ENTITY_KEY,
        cast_to_index("model_index + coalesce(taken, 0)").alias("model_index"),
    )


def _build_lookup(reviews: DataFrame, side: Side) -> DataFrame:
    label = entity_label(F.col(side.name_column), F.col(side.id_column))
    return (
        get_distinct_entities(reviews, side)
        .join(build_id_index(reviews, side), side.key)
        .select(
            "category",
            side.index_column,
            side.id_column,
            side.name_column,
            label.alias("label"),
        )
    )
