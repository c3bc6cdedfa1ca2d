"""Tests for the dashboard operators on a dataset small enough to verify by hand."""

import pytest

from starsift.operators import indexes, rankings, search, selection, stats
from starsift.operators.cleaning import cast_rating, clean_deliveries, rejected_reviews
from starsift.operators.histories import product_reviews, user_history
from starsift.schema import PRODUCT, USER
from tests.builders import NAN, make_delivery, make_review, make_reviews_df, table
from tests.compare import collect_sorted_rows

RAW_REVIEWS = [
    make_review(
        user_id,
        product_id,
        rating,
        title=title,
        user_name=user_name,
        review_time=review_time,
    )
    for product_id, title, user_id, user_name, rating, review_time in [
        ("P1", "Steel rod", "U1", "Ann", 5.0, 1296000000),
        ("P1", "Steel rod", "U2", "Élodie", 4.0, 1296086400),
        ("P1", "Steel rod v2", "U1", "Ann", 3.0, 1296172800),
        ("P2", "Bolt (M6)", "U1", "Ann", 4.5, 0),
        ("P2", "Bolt (M6)", "U3", None, 5.0, None),
        ("P3", None, "U1", "Ann B", 4.5, 1296259200),
        ("P3", None, "unknown", "unknown", 1.0, 1296000000),
        (None, "Washer", "U2", "Élodie", 5.0, 1296000000),
        ("P4", "Nut", None, None, 2.0, 1296000000),
        ("P4", "Nut", "U2", "Élodie", NAN, 1296000000),
        ("P4", "Nut", "U2", "Élodie", None, 1296000000),
    ]
]


@pytest.fixture(scope="module")
def reviews(spark):
    return make_reviews_df(spark, RAW_REVIEWS)


def test_every_review_is_either_clean_or_rejected(spark, reviews):
    assert reviews.count() == 7
    outcomes = collect_sorted_rows(
        rejected_reviews(table(spark, "reviews", RAW_REVIEWS)), "outcome"
    )
    assert outcomes == [
        ("nan_rating",),
        ("null_product",),
        ("null_rating",),
        ("null_user",),
    ]


def test_non_numeric_rating_casts_to_null(spark):
    assert collect_sorted_rows(
        cast_rating(table(spark, "rating string", [("4.5",), ("five",)]))
    ) == [(None,), (4.5,)]


def test_deduplicates_redeliveries_but_keeps_identical_reviews_with_distinct_ids(spark):
    feed = table(
        spark,
        "review_feed",
        [
            make_delivery(1, "u", "p"),
            make_delivery(1, "u", "p"),
            make_delivery(2, "u", "p"),
        ],
    )
    assert collect_sorted_rows(clean_deliveries(feed, "rating")) == [
        (1, "c", 5.0),
        (2, "c", 5.0),
    ]


def test_id_filters_accept_scalar_list_or_dataframe(spark, reviews):
    assert selection.filter_reviews_by_user(reviews, "U1").count() == 4
    assert selection.filter_reviews_by_user(reviews, ["u1", "U2", None]).count() == 1
    assert selection.filter_reviews_by_user(reviews, []).count() == 0
    product_keys = selection.build_key_table(spark, ["P1", "P1", "P9"], "product_id")
    assert selection.filter_reviews_by_product(reviews, product_keys).count() == 3
    category_product_keys = table(
        spark, "category string, product_id string", [("c", "P2"), ("other", "P1")]
    )
    assert (
        selection.filter_reviews_by_product(reviews, category_product_keys).count() == 2
    )
    assert selection.exclude_products(reviews, category_product_keys).count() == 5
    assert selection.exclude_products(reviews, ["P1", None]).count() == 4


def test_category_stats(reviews):
    assert collect_sorted_rows(stats.compute_global_stats(reviews)) == [
        ("c", 4, 3, 7, [1, 0, 1, 1, 2])
    ]
    assert collect_sorted_rows(stats.rating_distribution(reviews, 2, 4)) == [
        ("c", 2, 0, "2"),
        ("c", 3, 1, "3"),
        ("c", 4, 1, "4"),
    ]
    assert ("c", 4.5, 2) in collect_sorted_rows(stats.rating_counts(reviews))
    assert selection.select_interactions(reviews).count() == 7


def test_user_without_reviews_has_zero_mean(reviews):
    assert collect_sorted_rows(stats.user_stats(reviews, ["U1", "U9"])) == [
        ("c", "U1", 4, 4.25, "4.2/5", 1296259200, "29/01/2011"),
        ("c", "U9", 0, 0.0, "N/A", None, "N/A"),
    ]


def test_product_without_reviews_has_null_mean(reviews):
    assert collect_sorted_rows(stats.product_stats(reviews, ["P1", "P2", "P9"])) == [
        ("c", "P1", 3, 4.0, "4.0/5", 1296172800, "28/01/2011"),
        ("c", "P2", 2, 4.75, "4.8/5", 0, "N/A"),
        ("c", "P9", 0, None, "N/A", None, "N/A"),
    ]


def test_histories_are_sorted_newest_first(reviews):
    dates = [row.date for row in user_history(reviews, "U1").collect()]
    assert dates == ["29/01/2011", "28/01/2011", "26/01/2011", "N/A"]
    assert [row.user_name for row in product_reviews(reviews, "P2").collect()] == [
        "Ann",
        None,
    ]


def test_rankings_group_by_product_and_title(reviews):
    assert collect_sorted_rows(
        rankings.top_products(reviews), "rank", "title", "avg_rating"
    ) == [
        (1, "Bolt (M6)", 4.75),
        (2, "Steel rod", 4.5),
        (3, "Steel rod v2", 3.0),
        (4, None, 2.75),
    ]
    assert rankings.popular_products(reviews).isEmpty()
    popular_df = rankings.popular_products(reviews, min_reviews=2)
    assert collect_sorted_rows(popular_df, "rank", "product_id") == [
        (1, "P2"),
        (2, "P1"),
        (3, "P3"),
    ]
    assert collect_sorted_rows(
        rankings.similar_products(reviews, "P1"), "rank", "product_id"
    ) == [(1, "P2"), (2, "P3")]


def test_similar_products_returns_k_rows_when_anchor_titles_dominate_ranking(spark):
    anchor_reviews = [
        make_review("u", "many", 5.0, title=f"title {number}") for number in range(30)
    ]
    other_reviews = [
        make_review("u", f"other {number}", 4.0 - number) for number in range(4)
    ]
    similar_df = rankings.similar_products(
        make_reviews_df(spark, anchor_reviews + other_reviews), "many", k=3
    )
    assert collect_sorted_rows(similar_df, "rank", "product_id") == [
        (1, "other 0"),
        (2, "other 1"),
        (3, "other 2"),
    ]


def test_distinct_users_and_products_have_one_row_per_id_and_name(reviews):
    assert (
        search.get_distinct_users(reviews).count(),
        search.get_distinct_products(reviews).count(),
    ) == (5, 4)


def test_search_ignores_case_but_not_accents(reviews):
    assert collect_sorted_rows(search.search_users(reviews, "élo"), "label") == [
        ("Élodie (U2)",)
    ]
    assert search.search_users(reviews, "elo").isEmpty()
    assert search.search_users(reviews, "").count() == 4
    assert search.search_users(reviews, "U3").isEmpty()


def test_search_supports_regex_and_literal_matching(reviews):
    assert search.search_products(reviews, "r.d").count() == 2
    assert search.search_products(reviews, "r.d", regex=False).isEmpty()
    assert collect_sorted_rows(
        search.search_products(reviews, "(m6", regex=False), "product_id"
    ) == [("P2",)]


def test_all_saved_searches_run_when_terms_exceed_batch_size(
    spark, reviews, monkeypatch
):
    monkeypatch.setattr(search, "TERMS_PER_PASS", 2)
    search_terms = ["bolt", "(", None, "v2", "nothing", "M6", "steel"]
    terms_df = table(
        spark,
        "search_terms",
        [(2**40 + number, "product", term) for number, term in enumerate(search_terms)],
    )
    hits = collect_sorted_rows(
        search.run_saved_searches(reviews, terms_df, PRODUCT), "term_id"
    )
    assert [term_id - 2**40 for (term_id,) in hits] == [0, 3, 5, 6, 6]
    assert search.run_saved_searches(reviews, terms_df, USER).isEmpty()


def test_most_frequent_id_gets_index_zero(spark, reviews):
    user_index = indexes.build_id_index(reviews, USER)
    assert collect_sorted_rows(user_index, "user_index", "user_id") == [
        (0, "U1"),
        (1, "U2"),
        (2, "U3"),
        (3, "unknown"),
    ]
    requests = table(
        spark,
        "category string, user_id string",
        [("c", "U2"), ("c", None), ("d", "U2")],
    )
    assert collect_sorted_rows(indexes.resolve_users(requests, user_index)) == [
        ("c", None, None, 0, "popular"),
        ("c", "U2", 1, 1, "als"),
        ("d", "U2", None, 0, "popular"),
    ]
