"""Tables that are initially loaded from the reviews and then updated incrementally from the feed alone.

``build`` takes cleaned reviews and ``merge`` takes raw feed rows. Merges are idempotent per ``batch_id``:
replaying a batch, whether by accident or after a failure, never applies it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import merges
from starsift.operators.cleaning import clean_deliveries, clean_reviews
from starsift.operators.indexes import (
    assign_model_indexes,
    assign_new_indexes,
    count_ratings_per_entity,
)
from starsift.schema import ENTITY_KEY, PRODUCT
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.versions import KeyedTable

_INITIAL_LOAD = "reviews"


class LatestRatings:
    """Latest rating per user and product. A late-arriving older review never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "category string, user_id string, product_id string, rating float, review_time bigint, "
            "delivery_id bigint, change string"
        )
        self.table = KeyedTable(spark, path, schema, merges.PAIR_KEY)

    def build(self, reviews: DataFrame) -> None:
        """Initialize the table with the latest ratings from the reviews."""
        self.table.replace(
            merges.latest_ratings(reviews).withColumn("change", F.lit("kept")),
            _INITIAL_LOAD,
        )

    def merge(self, feed: DataFrame, batch_id: str) -> None:
        """Upsert the deliveries that are newer than the stored ratings."""
        self.table.upsert(
            merges.get_latest_rating_changes(self.table.read(), clean_reviews(feed)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the ratings; ``change`` is ``kept``, ``updated`` or ``inserted`` relative to the initial load."""
        return self.table.read()


class ProductStatistics:
    """Review count, mean rating and latest review time per product.

    Unlike a latest-value upsert, incrementing a count is not idempotent, and duplicates can arrive weeks later.
    To deduplicate, a ledger records the first batch to contain each delivery, and only that batch counts it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "category string, product_id string, total_reviews bigint, total_stars double, "
            "last_review bigint, new_reviews bigint"
        )
        self.table = KeyedTable(spark, f"{path}/totals", schema, PRODUCT.key)
        self.ledger = KeyedTable(
            spark, f"{path}/ledger", "delivery_id bigint, batch string", ["delivery_id"]
        )

    def build(self, reviews: DataFrame) -> None:
        """Initialize the table with per-product totals from the reviews."""
        self.table.replace(
            merges.aggregate_product_totals(reviews).selectExpr(
                "*", "0L AS new_reviews"
            ),
            _INITIAL_LOAD,
        )

    @scratch_scope()
    def merge(self, feed: DataFrame, batch_id: str) -> None:
        """Add the deliveries not already recorded by another batch. A partially applied batch must be rerun."""
        if self.table.folder.holds(batch_id):
            return
        seen_deliveries = self.ledger.read().filter(F.col("batch") != batch_id)
        deliveries = clean_deliveries(feed, "product_id", "rating", "review_time")
        new_deliveries = materialize(
            deliveries.join(seen_deliveries, "delivery_id", "anti")
        )
        self.ledger.upsert(
            new_deliveries.select("delivery_id", F.lit(batch_id).alias("batch")),
            batch_id,
        )
        self.table.upsert(
            merges.get_product_total_changes(self.table.read(), new_deliveries),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the statistics; ``new_reviews`` is the number of reviews added from the feed."""
        return self.table.read().selectExpr(
            *PRODUCT.key,
            "total_reviews",
            "total_stars / total_reviews AS avg_rating",
            "last_review",
            "new_reviews",
        )


class IdIndexes:
    """Append-only mapping from ID to model index, so stored factors remain valid as new IDs arrive."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "category string, side string, entity_id string, model_index int, is_new boolean"
        self.table = KeyedTable(spark, path, schema, ENTITY_KEY)

    @scratch_scope()
    def build(self, reviews: DataFrame) -> None:
        """Initialize the table by assigning an index to every user and product in the reviews."""
        indexed_entities = assign_model_indexes(count_ratings_per_entity(reviews))
        self.table.replace(
            indexed_entities.selectExpr(*ENTITY_KEY, "model_index", "false AS is_new"),
            _INITIAL_LOAD,
        )

    @scratch_scope()
    def merge(self, feed: DataFrame, batch_id: str) -> None:
        """Append indexes for previously unseen IDs."""
        new_entities = assign_new_indexes(
            self.table.read(), clean_deliveries(feed, "user_id", "product_id")
        )
        self.table.upsert(new_entities.withColumn("is_new", F.lit(True)), batch_id)

    def read(self) -> DataFrame:
        """Return the indexes; ``is_new`` flags the IDs added from the feed."""
        return self.table.read()


class CurrentNames:
    """Current name per user and title per product. Previous names are retained as rows so they can be counted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "category string, side string, entity_id string, name string, seen_at bigint"
        self.table = KeyedTable(spark, path, schema, merges.ENTITY_NAME_KEY)

    def build(self, reviews: DataFrame) -> None:
        """Initialize the table with the name history from the reviews."""
        self.table.replace(merges.build_name_history(reviews), _INITIAL_LOAD)

    def merge(self, feed: DataFrame, batch_id: str) -> None:
        """Upsert the names that are new or have a later ``seen_at`` timestamp."""
        self.table.upsert(
            merges.get_name_history_changes(self.table.read(), clean_reviews(feed)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current name of every user and product."""
        return merges.get_current_names(self.table.read())
