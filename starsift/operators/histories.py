"""Review histories of users and products, sorted newest first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import format_review_date
from starsift.operators.joins import broadcast_if_small, join_lookup, join_null_safe
from starsift.operators.selection import Ids, filter_by_ids
from starsift.schema import PRODUCT, USER, Side
from starsift.sources.scratch import materialize, materialize_with_metrics

# A key with more rows than this is treated as skewed and split across several tasks.
MAX_LIST_ROWS = 250_000

_USER_COLUMNS = [
    "product_id",
    "title",
    "rating",
    "helpfulness",
    "review_summary",
    "review_time",
]
_PRODUCT_COLUMNS = [
    "user_name",
    "rating",
    "helpfulness",
    "review_summary",
    "review_text",
    "review_time",
]


def user_history(
    reviews: DataFrame,
    ids: Ids | None = None,
    max_list_rows: int = MAX_LIST_ROWS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the review history of all users, or the given ones; see ``rank_by_recency``."""
    return rank_by_recency(
        filter_by_ids(reviews.select(*USER.key, *_USER_COLUMNS), USER, ids),
        USER,
        max_list_rows,
        totals,
    )


def product_reviews(
    reviews: DataFrame,
    ids: Ids | None = None,
    max_list_rows: int = MAX_LIST_ROWS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the full reviews of all products, or the given ones; see ``rank_by_recency``."""
    filtered_df = filter_by_ids(
        reviews.select(*PRODUCT.key, *_PRODUCT_COLUMNS), PRODUCT, ids
    )
    return rank_by_recency(filtered_df, PRODUCT, max_list_rows, totals)


def rank_by_recency(
    df: DataFrame,
    side: Side,
    max_list_rows: int = MAX_LIST_ROWS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Sort by category, entity id and descending review time, and add ``position`` and a display ``date``.

    ``position`` is the 1-based rank within the entity; ties share a rank and null times sort last. The rows are
    shuffled once, because the ranking window reuses the range partitioning of the sort. Pass ``totals``, with one
    row per entity and its ``total_reviews``, to skip the scan that detects skewed keys.
    """
    if totals is None:
        totals = df.groupBy(side.key).agg(F.count("*").alias("total_reviews"))
    skewed_keys, (n_skewed,) = materialize_with_metrics(
        totals.filter(f"total_reviews > {max_list_rows}"), F.count("*")
    )
    if not n_skewed:
        partition_key = side.key
        rank_offset = F.lit(0).cast("bigint")
        partitioned_df = df.repartitionByRange(*partition_key)
    else:
        partition_key = [*side.key, "ahead", "salt"]
        rank_offset = F.col("ahead")
        # Set the partition count explicitly: duplicate rows compress so well that AQE would coalesce the partitions.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = _split_skewed_lists(df, side, skewed_keys).repartitionByRange(
            n_partitions, *partition_key
        )
    time_desc = F.desc_nulls_last("review_time")
    ranked_df = partitioned_df.withColumn(
        "position",
        rank_offset
        + F.rank().over(Window.partitionBy(partition_key).orderBy(time_desc)),
    )
    return ranked_df.sortWithinPartitions(*partition_key, time_desc).select(
        *side.key,
        "position",
        *(name for name in df.columns if name not in side.key),
        format_review_date(F.col("review_time")).alias("date"),
    )


def _split_skewed_lists(df: DataFrame, side: Side, skewed_keys: DataFrame) -> DataFrame:
    """Split skewed keys into groups that are ranked independently, with each group's rank offset in ``ahead``.

    A non-skewed key stays in one group and is not shuffled here. A skewed key gets one group per review time, with
    an offset derived from the row counts per time; ``salt`` splits a group further if many reviews share the time.
    """
    skewed_keys = broadcast_if_small(skewed_keys)
    non_skewed_df, skewed_df = (
        join_lookup(df, skewed_keys, side.key, how) for how in ("anti", "semi")
    )
    offsets = _count_later_rows(
        skewed_df.groupBy(*side.key, "review_time").count(), side
    )
    salted_df = skewed_df.withColumn("salt", F.spark_partition_id())
    split_df = join_null_safe(
        salted_df, materialize(offsets), [*side.key, "review_time"]
    )
    # Materialize so that sampling for the range partitioning does not run this join a second time.
    return non_skewed_df.selectExpr("*", "0L AS ahead", "0 AS salt").unionByName(
        materialize(split_df)
    )


def _count_later_rows(time_counts: DataFrame, side: Side) -> DataFrame:
    """Compute ``ahead``, the number of later rows, from the ``count`` per entity and review time.

    The cumulative sum runs in two stages to bound the window size: within time buckets of about three days,
    then across the bucket totals.
    """

    def sum_later_counts(partition_cols: list[str], time_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(partition_cols).orderBy(F.desc_nulls_last(time_col))
        ) - F.col("count")

    bucket_key = [*side.key, "span"]
    time_counts = time_counts.withColumn("span", F.shiftright("review_time", 18))
    buckets = time_counts.groupBy(bucket_key).agg(F.sum("count").alias("count"))
    buckets = buckets.select(
        *bucket_key, sum_later_counts(side.key, "span").alias("in_later_spans")
    )
    joined_df = join_null_safe(
        time_counts.withColumn("in_span", sum_later_counts(bucket_key, "review_time")),
        buckets,
        bucket_key,
    )
    return joined_df.selectExpr(
        *side.key, "review_time", "in_later_spans + in_span AS ahead"
    )
