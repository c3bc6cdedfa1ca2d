"""Recommendations and predictions from a model table. Scores are raw dot products and may exceed five stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import round_score
from starsift.functions.vectors import dot
from starsift.model.matching import (
    COSINE_TILING,
    TilingConfig,
    top_k_by_dot_product,
    dot_product_matcher,
    nearest_by_cosine,
)
from starsift.operators.joins import hint_if_small, join_lookup
from starsift.operators.rankings import LIST_LENGTH
from starsift.operators.search import get_distinct_products
from starsift.operators.selection import Ids, filter_by_ids, select_side
from starsift.schema import PRODUCT, SIDES, USER, Side
from starsift.sources.scratch import materialize, materialize_with_metrics

TARGET_RECALL = 0.96

# The sample starts with about this many users and grows by this factor until estimated recall meets the target.
_INITIAL_SAMPLE_USERS = 500
_SAMPLE_GROWTH_FACTOR = 4


def top_product_lists(
    model: DataFrame,
    ids: Ids | None = None,
    k: int = LIST_LENGTH,
    rated: DataFrame | None = None,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return one row per user in the model, optionally filtered by ``ids``, with their top ``k`` ``matches``.

    Products that a user has already reviewed are included, unless the reviews are passed as ``rated``.
    """
    users = filter_by_ids(_factor_vectors(model, USER), USER, ids)
    excluded = (
        None
        if rated is None
        else rated.selectExpr(
            "category", "user_id AS query_id", "product_id AS item_id"
        )
    )
    return _top_k_lists(users, _factor_vectors(model, PRODUCT), k, tiling, excluded)


def top_product_lists_with_titles(
    model: DataFrame,
    catalogue: DataFrame,
    ids: Ids | None = None,
    k: int = LIST_LENGTH,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``top_product_lists`` as arrays of ``entries`` with the same content that ``with_titles`` produces.

    Titles are joined to the products before the search, which avoids exploding and shuffling the lists.
    """
    users = filter_by_ids(_factor_vectors(model, USER), USER, ids).toDF(
        "category", "query_id", "vector"
    )
    if isinstance(ids, DataFrame):
        # The search reads its queries twice, so materialize them to avoid recomputing the join.
        users = materialize(users)
    labels = catalogue.selectExpr(*PRODUCT.key, "struct(title) AS label")
    items = (
        _factor_vectors(model, PRODUCT)
        .join(labels, PRODUCT.key, "left")
        .toDF("category", "item_id", "vector", "label")
    )
    ranked_sql = "filter(transform(matches, (m, i) -> struct(i + 1 AS rank, m AS match)), e -> e.match.label IS NOT NULL)"
    entry_sql = "struct(e.rank, e.match.item_id AS product_id, e.match.label.title, e.match.score)"
    lists = top_k_by_dot_product(users, materialize(items), k, None, tiling)
    return lists.selectExpr(
        "category",
        "query_id AS user_id",
        f"transform({ranked_sql}, e -> {entry_sql}) AS entries",
    )


def top_products(
    model: DataFrame,
    ids: Ids | None = None,
    k: int = LIST_LENGTH,
    rated: DataFrame | None = None,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``top_product_lists`` exploded to one row per user and ``rank``. Ties go to the smaller product id."""
    return _explode_matches(top_product_lists(model, ids, k, rated, tiling), PRODUCT)


def top_users(
    model: DataFrame, k: int = LIST_LENGTH, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the ``k`` users with the highest predicted rating for each product, breaking ties by id."""
    return _explode_matches(
        _top_k_lists(
            _factor_vectors(model, PRODUCT), _factor_vectors(model, USER), k, tiling
        ),
        USER,
    )


def nearest_products(
    model: DataFrame, k: int = LIST_LENGTH, tiling: TilingConfig = COSINE_TILING
) -> DataFrame:
    """Return each product's ``k`` nearest neighbours by cosine similarity."""
    lists = nearest_by_cosine(
        _factor_vectors(model, PRODUCT).toDF("category", "item_id", "vector"), k, tiling
    )
    return _explode_matches(lists, PRODUCT).toDF(
        "category", "anchor_id", "rank", "product_id", "similarity"
    )


def approximate_top_products(
    model: DataFrame,
    k: int = LIST_LENGTH,
    recall: float = TARGET_RECALL,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Approximate ``top_products`` at roughly the target ``recall`` or better, without searching the whole catalogue.

    A random sample of each category's users gets exact lists, and all other users are scored only against the
    products on those lists. The fraction of sampled entries whose product appears only once estimates the miss
    rate for unsampled users (Good, 1953). The sample grows until that rate is low enough; no user is scored twice.
    """
    users = _factor_vectors(model, USER)
    products = _factor_vectors(model, PRODUCT)
    search = dot_product_matcher(
        products.toDF("category", "item_id", "vector"), k, tiling
    )
    user_hash = "pmod(xxhash64(user_id), 1000000000000) / 1e12"
    hash_ranges = users.groupBy("category").agg(
        F.expr("0D AS low"), F.expr(f"{_INITIAL_SAMPLE_USERS} / count(*) AS high")
    )
    hash_ranges, (n_pending,) = materialize_with_metrics(hash_ranges, F.count("*"))
    exact_lists = None
    while exact_lists is None or n_pending:
        sample = users.join(hint_if_small(hash_ranges, n_pending), "category").filter(
            f"{user_hash} >= low AND {user_hash} < high"
        )
        new_lists = search(
            sample.selectExpr("category", "user_id AS query_id", "factors AS vector")
        )
        new_lists = materialize(new_lists.toDF(*USER.key, "matches"))
        exact_lists = new_lists if exact_lists is None else exact_lists.union(new_lists)
        product_counts = (
            _explode_matches(exact_lists, PRODUCT).groupBy(PRODUCT.key).count()
        )
        miss_rates = product_counts.groupBy("category").agg(
            F.expr("count_if(count = 1) / sum(count) AS missed")
        )
        hash_ranges = hash_ranges.join(miss_rates, "category").filter(
            f"high < 1 AND missed > {1 - recall}"
        )
        hash_ranges = hash_ranges.selectExpr(
            "category", "high AS low", f"high * {_SAMPLE_GROWTH_FACTOR} AS high"
        )
        hash_ranges, (n_pending,) = materialize_with_metrics(hash_ranges, F.count("*"))
    candidates = materialize(products.join(product_counts, PRODUCT.key, "semi"))
    return _explode_matches(
        exact_lists.union(
            _top_k_lists(
                users.join(exact_lists, USER.key, "anti"), candidates, k, tiling
            )
        ),
        PRODUCT,
    )


def build_catalogue(reviews: DataFrame) -> DataFrame:
    """Return one title per reviewed product, taking the minimum so that the result is deterministic."""
    return (
        get_distinct_products(reviews)
        .groupBy("product_id", "category")
        .agg(F.min("title").alias("title"))
    )


def model_catalogue(model: DataFrame) -> DataFrame:
    """Return the ``build_catalogue`` result for a model's training reviews, read from the model's own lookups."""
    return select_side(model, PRODUCT, "name AS title")


def with_titles(lists: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add titles to users' lists. Products missing from the catalogue are dropped, leaving gaps in the ranks."""
    return join_lookup(lists, catalogue, PRODUCT.key).select(
        *USER.key, "rank", "product_id", "title", "score"
    )


def decode_recommendations(lists: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Format users' lists for display: apply ``with_titles`` and round scores to two decimals."""
    return with_titles(lists, catalogue).withColumn(
        "score", round_score(F.col("score"))
    )


def recommend(
    model: DataFrame, ids: Ids | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Return decoded recommendations for all users in a trained model, or the given ones. Unknown users are omitted."""
    entries = top_product_lists_with_titles(
        model, model_catalogue(model), ids, k
    ).selectExpr(*USER.key, "inline(entries)")
    return entries.withColumn("score", round_score(F.col("score")))


def with_factors(ratings: DataFrame, model: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``user_factors``, ``product_factors`` and their ``prediction`` to rows with a user and a product key."""
    for side in SIDES:
        ratings = join_lookup(
            ratings,
            select_side(model, side, f"factors AS {side.name}_factors"),
            side.key,
            how,
        )
    return ratings.withColumn("prediction", dot("user_factors", "product_factors"))


def predict_ratings(model: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add a ``prediction`` to each row, dropping rows whose user or product is not in the model."""
    return with_factors(ratings, model).select(*ratings.columns, "prediction")


def _factor_vectors(model: DataFrame, side: Side) -> DataFrame:
    return select_side(model, side, "factors")


def _top_k_lists(
    query_factors: DataFrame,
    item_factors: DataFrame,
    k: int,
    tiling: TilingConfig,
    excluded: DataFrame | None = None,
) -> DataFrame:
    queries = query_factors.toDF("category", "query_id", "vector")
    items = item_factors.toDF("category", "item_id", "vector")
    return top_k_by_dot_product(queries, items, k, excluded, tiling).toDF(
        *query_factors.columns[:2], "matches"
    )


def _explode_matches(lists: DataFrame, item_side: Side) -> DataFrame:
    return lists.selectExpr("*", "posexplode(matches)").selectExpr(
        *lists.columns[:2],
        "pos + 1 AS rank",
        f"col.item_id AS {item_side.id_column}",
        "col.score",
    )
