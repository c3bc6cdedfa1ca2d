"""Tests that jobs compute review counts once and reuse them across steps. All reviews are synthetic."""

import pytest

from starsift.operators.histories import product_reviews, user_history
from starsift.operators.rankings import (
    popular_products,
    aggregate_listing_ratings,
    similar_products,
    top_products,
)
from starsift.operators.sampling import sample_reviews
from starsift.operators.stats import aggregate_review_totals
from starsift.plans import pages
from starsift.queries.inputs import load_clean_reviews
from starsift.schema import PRODUCT, USER
from starsift.sources.scratch import materialize
from tests.builders import read_csv_rows, make_review, make_reviews_df, table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.traffic import recorded_stages

N_REVIEWS = 20_000


@pytest.fixture(scope="module")
def many_reviews(spark, tmp_path_factory):
    """Many reviews with few distinct users and products, so the input row count reveals the number of full scans."""
    data_dir = tmp_path_factory.mktemp("many")
    raw_rows = [
        make_review(f"u{n % 7}", f"p{n % 3}", 1.0 + n % 5, review_time=n)
        for n in range(N_REVIEWS)
    ]
    table(spark, "reviews", raw_rows).coalesce(1).write.parquet(
        str(data_dir / "reviews.parquet")
    )
    return load_clean_reviews(spark, str(data_dir))


@pytest.fixture(scope="module")
def odd_reviews(spark):
    """Edge-case reviews: duplicate rows, products with several titles, and null or empty keys, titles and times."""
    raw_rows = [
        make_review(
            user,
            product,
            1.0 + len(product or "") + n / 4,
            category=category,
            title=title,
            review_time=n or None,
        )
        for category in ("c", "", None)
        for user in ("u", "", None)
        for product in ("p", "qq", "", None)
        for n, title in enumerate((None, "", "T"))
    ]
    return make_reviews_df(
        spark, [*raw_rows * 5, make_review("u", "only", category="alone")]
    )


def count_input_scans(stages):
    return sum(stage.input_rows for stage in stages) // N_REVIEWS


def test_sampling_scans_once_to_count_and_once_to_sample(spark, many_reviews):
    with recorded_stages(spark) as stages:
        assert len(sample_reviews(many_reviews, 15).collect()) == 15
    assert count_input_scans(stages) == 2


@pytest.mark.parametrize("ranking", [top_products, similar_products, popular_products])
def test_materialized_listings_produce_same_ranking(odd_reviews, ranking):
    listings_df = materialize(aggregate_listing_ratings(odd_reviews))
    assert_same_rows(
        collect_sorted_rows(ranking(odd_reviews, listings=listings_df)),
        collect_sorted_rows(ranking(odd_reviews)),
    )


def test_precomputed_totals_produce_same_long_product_review_lists(odd_reviews):
    actual_df = product_reviews(
        odd_reviews,
        max_list_rows=5,
        totals=aggregate_review_totals(odd_reviews, PRODUCT),
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        collect_sorted_rows(product_reviews(odd_reviews)),
    )


def test_precomputed_totals_produce_same_long_user_histories(odd_reviews):
    actual_df = user_history(
        odd_reviews,
        "u",
        max_list_rows=5,
        totals=aggregate_review_totals(odd_reviews, USER),
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        collect_sorted_rows(user_history(odd_reviews, "u")),
    )


def test_user_pages_aggregate_users_and_listings_once(
    spark, many_reviews, like_a_cluster, tmp_path
):
    view_rows = [
        (0, "c", "A (u1)"),
        (0, "c", "A (u1)"),
        (1, "c", "B (new)"),
        (2, None, "A (u1)"),
        (3, "c", None),
    ]
    views_df = table(
        spark,
        "page_views",
        [
            (view_id, None, category, "user", label)
            for view_id, category, label in view_rows
        ],
    )
    with recorded_stages(spark) as stages:
        page_rows = collect_sorted_rows(
            pages.user_pages(views_df, many_reviews, str(tmp_path)),
            "view_id",
            "user_id",
            "total_reviews",
        )
    n_user_reviews = len(range(1, N_REVIEWS, 7))
    assert page_rows == [
        (0, "u1", n_user_reviews),
        (0, "u1", n_user_reviews),
        (1, "new", 0),
        (2, "u1", 0),
        (3, None, 0),
    ]
    assert (
        len(read_csv_rows(tmp_path / "user_histories" / "category=c")) == n_user_reviews
    )
    rec_rows = read_csv_rows(tmp_path / "recommendations" / "category=c")
    actual_recs = sorted(
        (row["user_id"], row["source"], row["title"]) for row in rec_rows
    )
    assert actual_recs == [("new", "popular", "")] * 3 + [("u1", "als", "")] * 3
    # Five scans of the reviews and one of the rating matrix.
    assert count_input_scans(stages) <= 6
