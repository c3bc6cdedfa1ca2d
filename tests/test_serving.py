"""Tests for serving and evaluating recommendations, including behaviour on model failure."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from starsift.operators.rankings import popular_products
from starsift.plans import downloads
from starsift.queries.inputs import load_clean_reviews
from starsift.queries.reports import export_recommendations
from tests.builders import read_csv_rows, make_review, make_reviews_df, table
from tests.compare import collect_sorted_rows

MODEL_ROWS = [
    ("c", "user", "known", [1.0, 2.0]),
    ("c", "product", "liked", [1.0, 0.0]),
    ("c", "product", "niche", [0.125, 3.0]),
    ("c", "product", "withdrawn", [2.0, 1.0]),
    ("d", "user", "known", [1.0, 1.0]),
    ("d", "product", "withdrawn", [1.0, 1.0]),
]
EXPECTED_POPULAR_RECOMMENDATIONS = [(1, "popular", "liked", 4.0)]


@pytest.fixture(scope="module")
def reviews(spark):
    liked_rows = [
        make_review(f"u{n}", "liked", 4.0, title="Liked", category=category)
        for n in range(10)
        for category in "cd"
    ]
    return make_reviews_df(spark, [*liked_rows, make_review("known", "niche")])


@pytest.fixture(scope="module")
def requests(spark):
    return table(
        spark,
        "recommend_requests",
        [{"request_id": 1, "category": "c", "user_id": "known"}],
    )


def compute_top_ten_scores(model):
    """For each user in a saved model, yield the scores of all products in their category and the top ten scores."""
    rows = model.collect()
    for user in (row for row in rows if row.side == "user"):
        products = (
            row
            for row in rows
            if (row.side, row.category) == ("product", user.category)
        )
        scores = {
            product.entity_id: np.dot(user.factors, product.factors)
            for product in products
        }
        yield (user.category, user.entity_id), (
            scores,
            sorted(scores.values(), reverse=True)[:10],
        )


def test_exported_recommendations_preserve_empty_ids_and_titles(spark, tmp_path):
    raw_rows = [make_review("", "", title="Rod"), make_review("", "", title="")]
    table(spark, "reviews", raw_rows).write.parquet(str(tmp_path / "reviews.parquet"))
    assert collect_sorted_rows(
        export_recommendations(spark, str(tmp_path)), "user_id", "product_id", "title"
    ) == [("", "", "")]


def test_export_writes_one_file_per_download_and_overwrites_previous_export(
    spark, tmp_path
):
    user_ids = ["a", "A", "", "../a", "a" * 300]
    raw_rows = [
        make_review(user, f"p{n}", review_time=n, title=f'"{user}"\n')
        for user in user_ids
        for n in (1, 3, 2)
    ]
    for viewed_ids in (["a"], user_ids[1:]):
        views_df = table(
            spark,
            "page_views",
            [(0, None, "c", "user", f"x ({user})") for user in viewed_ids],
        )
        model = table(spark, "saved_factors", MODEL_ROWS)
        manifest = downloads.export_downloads(
            views_df, make_reviews_df(spark, raw_rows), model, str(tmp_path)
        ).collect()
    paths = {row.entity_id: Path(urlparse(row.path).path) for row in manifest}
    assert sorted(paths) == sorted(viewed_ids) and sorted(paths.values()) == sorted(
        tmp_path.rglob("*.csv")
    )
    for user, path in paths.items():
        rows = [(row["title"], row["product_id"]) for row in read_csv_rows(path.parent)]
        assert rows == [(f'"{user}"\n', product) for product in ("p3", "p2", "p1")]


def test_exported_recommendations_are_complete_and_favour_highly_rated_products(
    spark, sample_data
):
    recs = export_recommendations(spark, sample_data).toPandas().sort_values("rank")
    ratings = (
        load_clean_reviews(spark, sample_data)
        .select("category", "user_id", "product_id", "rating")
        .toPandas()
    )
    for category, category_ratings in ratings.groupby("category"):
        mean_ratings = category_ratings.groupby("product_id").rating.mean()
        category_recs = recs[recs.category == category]
        recs_by_user = category_recs.groupby("user_id")
        assert recs_by_user.product_id.nunique().to_dict() == dict.fromkeys(
            category_ratings.user_id, min(10, len(mean_ratings))
        )
        assert (
            recs_by_user.score.is_monotonic_decreasing.all()
            and category_recs.score.equals(category_recs.score.round(2))
        )
        assert (
            len(mean_ratings) < 50
            or mean_ratings[category_recs.product_id].mean() > mean_ratings.mean() + 0.3
        )


def test_download_manifest_matches_written_files_without_driver_file_listing(
    spark, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    # Synthetic text that contains every kind of line ending and exceeds the default CSV field size limit.
    text = ' "a",\r\nb\r\0é ' * 20_000
    raw_rows = [
        make_review(f"u{n}", "p", 4.1, review_time=time)
        for n in range(150)
        for time in (1, 2, 3)
    ]
    reviews = make_reviews_df(
        spark,
        [*raw_rows, make_review("other", "p", 1.0, review_time=4, review_text=text)],
    )
    views = [
        (0, None, "c", "product", "x (p)"),
        *((0, None, "c", "user", f"x (u{n})") for n in range(150)),
    ]
    views = table(spark, "page_views", views)
    model = table(spark, "saved_factors", MODEL_ROWS)
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    initial_count = files_discovered.getCount()
    manifest_df = downloads.export_downloads(views, reviews, model, str(tmp_path))
    manifest = {row.entity_id: row for row in manifest_df.collect()}
    assert files_discovered.getCount() - initial_count < 100
    product_entry = manifest.pop("p")
    assert product_entry.n_rows == 451
    assert (
        text.replace('"', '""').encode()
        in Path(urlparse(product_entry.path).path).read_bytes()
    )
    assert [(row.n_rows, row.value_sum) for row in manifest.values()] == [
        (3, 3 * float(np.float32(4.1)))
    ] * 150
