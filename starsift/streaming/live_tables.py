"""Aggregate tables maintained incrementally from the review feed.

Spark's state store deduplicates redeliveries and holds the running aggregates, so a batch's cost depends on what it
changes rather than on the full history. There is no watermark, so late reviews are never dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import format_review_date, to_utc_date
from starsift.operators.cleaning import clean_reviews
from starsift.operators.joins import join_null_safe
from starsift.operators.rankings import (
    LISTING_KEY,
    POPULAR_MIN_REVIEWS,
    RANKING_SCHEMA,
    get_top_listings,
)
from starsift.operators.selection import explode_by_side
from starsift.operators.stats import aggregate_review_totals
from starsift.operators.trends import with_review_day
from starsift.schema import ENTITY_KEY, PRODUCT, STARS, USER
from starsift.sources.files import run_stage
from starsift.sources.lookups import LookupTable
from starsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)
from starsift.sources.versions import KeyedTable
from starsift.streaming.runner import (
    StreamOptions,
    deduplicate_deliveries,
    start_foreach_batch,
)


class LiveTable(ABC):
    """Base class for tables maintained by upserting the aggregates that each micro-batch of the feed changes."""

    schema: ClassVar[str]
    keys: ClassVar[list[str]]
    feed_columns: ClassVar[list[str]]

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.out = out
        self.table = KeyedTable(spark, f"{out}/table", self.schema, self.keys)

    def start(
        self, feed: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the streaming query on the raw feed."""
        deliveries = clean_reviews(feed).select(
            "delivery_id", "category", *self.feed_columns
        )
        changes = self._aggregate(deduplicate_deliveries(deliveries, options))
        return start_foreach_batch(
            changes, self._handle, f"{self.out}/checkpoint", "update", options
        )

    def read(self) -> DataFrame:
        """Return the aggregates as of the last completed batch."""
        return self.table.read()

    @abstractmethod
    def _aggregate(self, deliveries: DataFrame) -> DataFrame:
        """Build the streaming aggregation over the clean deliveries."""

    def _publish(self, changes: DataFrame, label: str) -> None:
        self.table.upsert(changes, label)

    def _handle(self, changes: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.table.folder.holds(label):
            # A replayed batch is not rewritten, but Spark commits its state only when its rows are consumed.
            changes.write.format("noop").mode("append").save()
        self._publish(changes, label)


class LiveUserStats(LiveTable):
    """Review count, mean rating and latest review time per user."""

    schema = (
        "category string, user_id string, total_reviews bigint, avg_rating double, last_review bigint, "
        "last_review_date string"
    )
    keys = USER.key
    feed_columns = ["user_id", "rating", "review_time"]

    def _aggregate(self, deliveries: DataFrame) -> DataFrame:
        return aggregate_review_totals(deliveries, USER).withColumn(
            "last_review_date", format_review_date(F.col("last_review"))
        )


class LiveDailyRatings(LiveTable):
    """Review count and mean rating per UTC review date. ``n_late`` counts the reviews sent on a later date."""

    schema = (
        "category string, day date, n_reviews bigint, avg_rating double, n_late bigint"
    )
    keys = ["category", "day"]
    feed_columns = ["sent_at", "rating", "review_time"]

    def _aggregate(self, deliveries: DataFrame) -> DataFrame:
        return (
            with_review_day(deliveries)
            .groupBy(self.keys)
            .agg(
                F.count("*").alias("n_reviews"),
                F.avg("rating").alias("avg_rating"),
                F.count_if(to_utc_date(F.unix_seconds("sent_at")) > F.col("day")).alias(
                    "n_late"
                ),
            )
        )


class LiveColdStartIds(LiveTable):
    """Users and products that appear in the feed but are missing from a model, with their earliest delivery."""

    schema = "category string, side string, entity_id string, n_reviews bigint, first_delivery_id bigint"
    keys = ENTITY_KEY
    feed_columns = ["sent_at", "user_id", "product_id"]

    def __init__(self, spark: SparkSession, out: str, model: DataFrame) -> None:
        super().__init__(spark, out)
        self.known = LookupTable.write(
            model.select(self.keys),
            new_scratch_path(spark, "ids"),
            self.keys,
            model.count(),
        )

    def _aggregate(self, deliveries: DataFrame) -> DataFrame:
        return (
            explode_by_side(deliveries, "sent_at", "delivery_id")
            .groupBy(self.keys)
            .agg(
                F.count("*").alias("n_reviews"),
                F.expr(
                    "min(struct(sent_at, delivery_id)).delivery_id AS first_delivery_id"
                ),
            )
        )

    def _publish(self, changes: DataFrame, label: str) -> None:
        # Look up ids after aggregating, when even a hot key is a single row.
        changes = materialize(changes)
        self.table.upsert(
            changes.join(self.known.find(changes), self.keys, "anti"), label
        )


class LivePopularProducts(LiveTable):
    """Popular product rankings per category, computed over both the stored reviews and the feed.

    Each batch looks up stored totals only for the listings it changes. When a mean rating drops, any listing with
    enough reviews can enter the ranking, so the table holds all eligible listings. A category is re-ranked only when
    one of its eligible listings changes.
    """

    schema = "category string, product_id string, title string, total_reviews bigint, avg_rating double"
    keys = LISTING_KEY
    feed_columns = ["product_id", "title", "rating"]

    def __init__(self, spark: SparkSession, out: str, reviews: DataFrame) -> None:
        """Aggregate and rank the stored reviews, unless ``out`` has already been initialized."""
        super().__init__(spark, out)
        self.lists = KeyedTable(
            spark, f"{out}/lists", RANKING_SCHEMA, ["category", "rank"]
        )
        run_stage(
            spark, f"{out}/stored_totals", lambda path: self._start_from(reviews, path)
        )
        self.stored_totals = LookupTable.load(spark, f"{out}/stored_totals")

    def read(self) -> DataFrame:
        """Return the rankings as of the last completed batch."""
        return self.lists.read()

    @scratch_scope()
    def _start_from(self, reviews: DataFrame, path: str) -> None:
        totals, (n_listings,) = materialize_with_metrics(
            self._aggregate(reviews), F.count("*")
        )
        LookupTable.write(
            totals.toDF(*self.keys, "stored_reviews", "stored_stars"),
            path,
            PRODUCT.key,
            n_listings,
        )
        self.table.replace(self._eligible(totals), "reviews")
        self.lists.replace(get_top_listings(self.table.read()), "reviews")

    def _aggregate(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.groupBy(self.keys).agg(
            F.count("*").alias("n_reviews"), F.sum("rating").alias("stars")
        )

    def _publish(self, changes: DataFrame, label: str) -> None:
        changes = materialize(changes)
        totals = join_null_safe(
            changes, self.stored_totals.find(changes), self.keys, "left"
        ).selectExpr(
            *self.keys,
            "n_reviews + nvl(stored_reviews, 0) AS n_reviews",
            "stars + nvl(stored_stars, 0) AS stars",
        )
        eligible, (changed_categories,) = materialize_with_metrics(
            self._eligible(totals), F.collect_set("category")
        )
        if changed_categories:
            self.table.upsert(eligible, label)
            is_changed = F.col("category").isin(list(changed_categories))
            ranked = get_top_listings(self.table.read().filter(is_changed))
            self.lists.replace(
                self.lists.read().filter(~is_changed).union(ranked), label
            )

    def _eligible(self, totals: DataFrame) -> DataFrame:
        eligible = totals.filter(f"n_reviews >= {POPULAR_MIN_REVIEWS}")
        return eligible.selectExpr(
            *self.keys, "n_reviews AS total_reviews", "stars / n_reviews AS avg_rating"
        )


class LiveGlobalStats(LiveTable):
    """Exact user, product and review counts and the rating histogram per category.

    Streaming queries do not support distinct aggregations, so the state holds one row per user, product and rating
    value instead. An id increments the published counts only in the batch where it first appears.
    """

    schema = "category string, kind string, rating float, n bigint"
    keys = ["category", "kind", "rating"]
    feed_columns = ["user_id", "product_id", "rating"]

    def read(self) -> DataFrame:
        """Return the statistics as of the last completed batch."""
        rating_counts_sql = ", ".join(
            f"sum(IF(rating = {stars}, n, 0))" for stars in STARS
        )
        return (
            self.table.read()
            .groupBy("category")
            .agg(
                F.expr("sum(IF(kind = 'user', n, 0)) AS n_users"),
                F.expr("sum(IF(kind = 'product', n, 0)) AS n_products"),
                F.expr("sum(IF(kind = 'rating', n, 0)) AS n_reviews"),
                F.expr(f"array({rating_counts_sql}) AS rating_counts"),
            )
        )

    def _aggregate(self, deliveries: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp and stays the same on replay.
        unpivoted = deliveries.selectExpr(
            "category",
            f"""stack(3, 'user', user_id, NULL, 'product', product_id, NULL,
                         'rating', NULL, IF(rating IN {STARS}, rating, NULL)) AS (kind, id, rating)""",
            "current_timestamp() AS batch_time",
        )
        return unpivoted.groupBy(*self.keys, "id").agg(
            F.count("*").alias("n_reviews"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )

    def _publish(self, changes: DataFrame, label: str) -> None:
        updates = changes.selectExpr(
            *self.keys, "IF(kind = 'rating', n_reviews, bigint(is_new)) AS n"
        )
        merged_count = F.expr("IF(kind = 'rating', max(n), sum(n)) AS n")
        self.table.replace(
            updates.union(self.table.read()).groupBy(self.keys).agg(merged_count), label
        )
