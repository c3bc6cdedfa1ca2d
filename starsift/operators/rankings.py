"""Products ranked by mean rating.

Rankings are computed per *listing*: a product and one of its titles. A retitled product has several listings. A job
that ranks the same reviews more than once can materialize the output of ``aggregate_listing_ratings`` and pass it as
``listings``, which is then read instead of the reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import broadcast_if_small
from starsift.operators.ordering import add_row_numbers, top_per_group
from starsift.operators.selection import Ids, get_requested_keys
from starsift.schema import PRODUCT

LIST_LENGTH = 10
POPULAR_MIN_REVIEWS = 10

LISTING_KEY = ["category", "product_id", "title"]
LISTING_COLUMNS = ["product_id", "title", "total_reviews", "avg_rating"]
RANKING_SCHEMA = "category string, rank int, product_id string, title string, total_reviews bigint, avg_rating double"


def listing_order() -> list[Column]:
    """Return a deterministic sort order: highest mean rating, then most reviews, then id and title."""
    return [
        F.desc("avg_rating"),
        F.desc("total_reviews"),
        F.asc("product_id"),
        F.asc_nulls_last("title"),
    ]


def aggregate_listing_ratings(reviews: DataFrame, min_reviews: int = 1) -> DataFrame:
    """Compute the review count and mean rating of each listing with at least ``min_reviews`` reviews."""
    listings = reviews.groupBy(LISTING_KEY).agg(
        F.count("*").alias("total_reviews"), F.avg("rating").alias("avg_rating")
    )
    return (
        listings.filter(f"total_reviews >= {min_reviews}")
        if min_reviews > 1
        else listings
    )


def get_top_listings(
    listings: DataFrame, k: int = LIST_LENGTH, per: Sequence[str] = ("category",)
) -> DataFrame:
    """Return the top ``k`` pre-aggregated listings of each group, with their ``rank``."""
    return top_per_group(listings, per, listing_order(), k).select(
        *per, "rank", *LISTING_COLUMNS
    )


def collect_listings_per_category(
    top_listings: DataFrame, output_col: str
) -> DataFrame:
    """Collect the output of ``get_top_listings`` into one array per category, in rank order."""
    return top_listings.groupBy("category").agg(
        F.sort_array(F.collect_list(F.struct("rank", *LISTING_COLUMNS))).alias(
            output_col
        )
    )


def top_products(
    reviews: DataFrame, k: int = LIST_LENGTH, listings: DataFrame | None = None
) -> DataFrame:
    """Return the top-rated listings with no minimum review count, so a single five-star review can rank first."""
    return get_top_listings(
        aggregate_listing_ratings(reviews) if listings is None else listings, k
    )


def popular_products(
    reviews: DataFrame,
    k: int = LIST_LENGTH,
    min_reviews: int = POPULAR_MIN_REVIEWS,
    listings: DataFrame | None = None,
) -> DataFrame:
    """Return the top-rated listings with at least ``min_reviews`` reviews, the fallback for cold-start users."""
    if listings is None:
        return get_top_listings(aggregate_listing_ratings(reviews, min_reviews), k)
    return get_top_listings(listings.filter(f"total_reviews >= {min_reviews}"), k)


def rank_listings(reviews: DataFrame) -> DataFrame:
    """Return every listing with its 1-based ``rank`` within its category."""
    numbered_df = add_row_numbers(
        aggregate_listing_ratings(reviews), listing_order(), rank=["category"]
    )
    return numbered_df.withColumn("rank", F.expr("rank + 1"))


def similar_products(
    reviews: DataFrame,
    ids: Ids | None = None,
    k: int = LIST_LENGTH,
    listings: DataFrame | None = None,
) -> DataFrame:
    """For all products or the given ones, return the top-rated listings of other products in the category.

    This does not measure similarity; use ``co_reviewed_products`` or ``nearest_products`` for that.
    """
    if ids is None and listings is not None:
        # Each narrow key explodes into ``k`` wide rows, which AQE cannot predict when it coalesces small partitions.
        n_partitions = int(
            reviews.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        ids = listings.repartition(n_partitions, *PRODUCT.key)
    anchors = get_requested_keys(reviews, PRODUCT, reviews if ids is None else ids)
    return AlternativeListings(reviews, k, listings).list_for(anchors)


class AlternativeListings:
    """Looks up the top ``k`` listings in a product's category, excluding the product's own listings.

    Each product is capped at ``k`` listings, so the category's top ``2k`` always contain the top ``k`` after any
    one product is excluded. A lookup then only has to filter that small array.
    """

    def __init__(
        self,
        reviews: DataFrame,
        k: int = LIST_LENGTH,
        listings: DataFrame | None = None,
    ) -> None:
        listings = aggregate_listing_ratings(reviews) if listings is None else listings
        candidates = top_per_group(listings, PRODUCT.key, listing_order(), k).drop(
            "rank"
        )
        self.shortlists = broadcast_if_small(
            collect_listings_per_category(
                get_top_listings(candidates, 2 * k), "shortlist"
            )
        )
        self.k = k

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add an ``alternatives`` array for each row's product; it is empty if ``product_id`` is null."""
        alternatives_expr = f"slice(filter(shortlist, entry -> entry.product_id != product_id), 1, {self.k})"
        joined_df = df.join(self.shortlists, "category", "left")
        return joined_df.selectExpr(
            *df.columns, f"coalesce({alternatives_expr}, array()) AS alternatives"
        )

    def list_for(self, anchors: DataFrame) -> DataFrame:
        """Return one row per anchor product and alternative. Each anchor's rows are contiguous and in rank order."""
        exploded_df = self.attach_to(anchors).selectExpr(
            "category", "product_id", "posexplode(alternatives)"
        )
        return exploded_df.selectExpr(
            "category",
            "product_id AS anchor_id",
            "pos + 1 AS rank",
            *(f"col.{name}" for name in LISTING_COLUMNS),
        )
