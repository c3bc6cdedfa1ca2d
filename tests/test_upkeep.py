"""Tests that incremental merges are idempotent and independent of how the feed is split into batches."""

import pytest

from starsift.plans.upkeep import (
    CurrentNames,
    IdIndexes,
    LatestRatings,
    ProductStatistics,
)
from starsift.queries import upkeep
from starsift.queries.inputs import load_clean_reviews
from starsift.sources.tables import load_table
from tests.builders import make_delivery, make_review, make_reviews_df, table
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (LatestRatings, upkeep.LATEST_RATINGS_SQL),
        (ProductStatistics, upkeep.REFRESHED_PRODUCT_STATS_SQL),
        (CurrentNames, upkeep.CURRENT_NAMES_SQL),
    ],
    ids=["ratings", "statistics", "names"],
)
def test_overlapping_replayed_and_out_of_order_batches_match_full_recompute(
    spark, awkward_data, tmp_path, kind, sql
):
    feed_df = load_table(spark, awkward_data, "review_feed")
    batch_filters = {
        "late": "pmod(delivery_id, 3) > 0",
        "early": "pmod(delivery_id, 3) < 2",
        "resent": "true",
    }
    for batch_name in ("late", "early", "late", "resent"):
        target = kind(spark, str(tmp_path))
        target.build(load_clean_reviews(spark, awkward_data))
        target.merge(feed_df.filter(batch_filters[batch_name]), batch_name)
    assert_matches_sql(target.read(), sql, awkward_data)


def test_merge_recovers_from_failure_between_writes_without_data_loss(
    spark, tmp_path, monkeypatch
):
    target = ProductStatistics(spark, str(tmp_path))
    target.build(make_reviews_df(spark, [make_review("u", "p", 2.0)]))
    feed_df = table(spark, "review_feed", [make_delivery(1, "u", "p", 4.0)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(target.table, "upsert", lambda *_: 1 / 0)
        target.merge(feed_df, "first")
    assert collect_sorted_rows(target.read()) == [("c", "p", 1, 2.0, None, 0)]
    target.merge(feed_df, "first")
    assert collect_sorted_rows(target.read()) == [("c", "p", 2, 3.0, None, 1)]


def test_indexes_are_append_only(spark, tmp_path):
    target = IdIndexes(spark, str(tmp_path))
    target.build(make_reviews_df(spark, [make_review("old", "p")]))
    first_batch_df = table(
        spark,
        "review_feed",
        [
            make_delivery(1, "z", "p"),
            make_delivery(2, "z", "p"),
            *[make_delivery(3, "y", "p")] * 3,
        ],
    )
    target.merge(first_batch_df, "first")
    target.merge(
        table(
            spark,
            "review_feed",
            [make_delivery(4, "a", "p"), make_delivery(5, "a", "p", category="d")],
        ),
        "second",
    )
    target.merge(first_batch_df, "again")
    user_rows = collect_sorted_rows(
        target.read().filter("side = 'user'"),
        "category",
        "model_index",
        "entity_id",
        "is_new",
    )
    assert user_rows == [
        ("c", 0, "old", False),
        ("c", 1, "z", True),
        ("c", 2, "y", True),
        ("c", 3, "a", True),
        ("d", 0, "a", True),
    ]
    assert spark.read.parquet(target.table.folder.latest().path).isEmpty()
