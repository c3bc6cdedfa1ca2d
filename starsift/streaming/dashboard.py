"""Streaming job that enriches each dashboard page view with the page's summary metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.labels import NOT_AVAILABLE, parse_label
from starsift.operators.cleaning import clean_reviews
from starsift.operators.joins import join_lookup
from starsift.operators.selection import to_entity_rows
from starsift.operators.stats import product_stats, user_stats
from starsift.plans.ingest import read_review_table
from starsift.schema import PRODUCT, USER
from starsift.sources.layout import list_category_folders
from starsift.sources.lookups import LookupTable
from starsift.sources.scratch import materialize_with_metrics, new_scratch_path
from starsift.sources.tables import append_batch, empty_table, read_batches
from starsift.streaming.runner import StreamOptions, start_foreach_batch

_METRICS_SCHEMA = "total_reviews bigint, n_users bigint, n_products bigint, rating_text string, last_review_date string"

# ``subject`` is the page's user or product id, or an empty string for a category overview.
_PAGE_KEY = ["category", "page", "subject"]


class DashboardServer:
    """Appends a response for each page view to a table, exactly once.

    The ``status`` is ``invalid`` if the category is not in ``on_offer``, ``missing`` if the review ``table`` has no
    partition for it, ``no_selection`` if a user or product page has no entity id, and ``ok`` otherwise. A category is
    loaded on first request and the metrics for all its pages are precomputed, so later views cost only a lookup.
    Changes to ``table`` or ``on_offer`` take effect after a restart.
    """

    def __init__(
        self, spark: SparkSession, out: str, table: str, on_offer: DataFrame
    ) -> None:
        self.spark = spark
        self.out = out
        self.table = table
        self.on_offer = on_offer.selectExpr("category", "true AS is_offered").distinct()
        self.with_data = list(list_category_folders(spark, table))
        self.loaded: dict[frozenset[str], LookupTable] = {}

    def start(
        self, views: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the streaming query on the page views."""
        entity_id = F.when(F.col("page") != "global", parse_label(F.col("label"))["id"])
        parsed_views = views.select(
            "view_id", "category", "page", entity_id.alias("entity_id")
        )
        return start_foreach_batch(
            parsed_views, self._answer, f"{self.out}/checkpoint", "append", options
        )

    def read(self) -> DataFrame:
        """Return the responses so far. Metrics are null for rejected views and where they do not apply to the page."""
        schema = f"view_id bigint, category string, page string, entity_id string, status string, {_METRICS_SCHEMA}"
        return read_batches(
            self.spark, f"{self.out}/answers", schema, by_category=False
        )

    def _answer(self, views: DataFrame, batch_id: int) -> None:
        status = (
            F.when(F.col("is_offered").isNull(), "invalid")
            .when(~F.col("category").isin(self.with_data), "missing")
            .when(F.expr("page != 'global' AND entity_id IS NULL"), "no_selection")
            .otherwise("ok")
        )
        validated = join_lookup(views, self.on_offer, ["category"], "left").select(
            *views.columns, status.alias("status")
        )
        validated, (requested_categories,) = materialize_with_metrics(
            validated.selectExpr(
                "*", "IF(status = 'ok', coalesce(entity_id, ''), NULL) AS subject"
            ),
            F.expr("collect_set(IF(status = 'ok', category, NULL))"),
        )
        no_review_defaults = {
            "total_reviews": "0",
            **dict.fromkeys(("rating_text", "last_review_date"), f"'{NOT_AVAILABLE}'"),
        }
        responses = join_lookup(
            validated,
            self._figures(validated, frozenset(requested_categories)),
            _PAGE_KEY,
            "left",
        ).withColumns(
            {
                name: F.expr(
                    f"IF(status = 'ok' AND page != 'global', coalesce({name}, {default}), {name})"
                )
                for name, default in no_review_defaults.items()
            }
        )
        append_batch(
            responses.drop("subject"),
            f"{self.out}/answers",
            batch_id,
            by_category=False,
        )

    def _figures(self, views: DataFrame, categories: frozenset[str]) -> DataFrame:
        if new_categories := categories.difference(*self.loaded):
            self.loaded[new_categories] = self._load(sorted(new_categories))
        matches = (
            lookup.find(views)
            for loaded_categories, lookup in self.loaded.items()
            if loaded_categories & categories
        )
        empty_df = empty_table(
            self.spark,
            f"category string, page string, subject string, {_METRICS_SCHEMA}",
        )
        return reduce(DataFrame.unionByName, matches, empty_df)

    def _load(self, categories: list[str]) -> LookupTable:
        """Build a lookup table of page metrics for these categories. Overviews roll up the user and product pages."""
        reviews = clean_reviews(
            read_review_table(self.spark, self.table).filter(
                F.col("category").isin(categories)
            )
        )
        metric_columns = "total_reviews", "rating_text", "last_review_date"
        pages = to_entity_rows(user_stats(reviews), USER, *metric_columns)
        pages = pages.union(
            to_entity_rows(product_stats(reviews), PRODUCT, *metric_columns)
        )
        pages, (n_pages,) = materialize_with_metrics(
            pages.toDF(*_PAGE_KEY, *metric_columns), F.count("*")
        )

        categories_df = self.spark.range(1).select(
            F.explode(F.lit(categories)).alias("category")
        )
        overviews = (
            pages.unionByName(categories_df, True)
            .groupBy("category")
            .agg(
                F.expr(
                    f"sum(IF(page = '{USER.name}', total_reviews, 0)) AS total_reviews"
                ),
                F.expr(f"count_if(page = '{USER.name}') AS n_users"),
                F.expr(f"count_if(page = '{PRODUCT.name}') AS n_products"),
            )
        )
        page_metrics = pages.unionByName(
            overviews.selectExpr("*", "'global' AS page", "'' AS subject"), True
        )
        return LookupTable.write(
            page_metrics, new_scratch_path(self.spark, "pages"), _PAGE_KEY, n_pages
        )
