"""Tests for batch job outputs and reruns. The raw dump contents are synthetic."""

import pytest

from starsift.plans import ingest, pages
from starsift.sources.layout import RawFiles
from tests.builders import (
    read_csv_rows,
    get_file_mtimes,
    make_review,
    make_reviews_df,
    table,
    write_file,
)
from tests.compare import collect_sorted_rows


def format_raw_reviews(*ratings):
    record_template = "review/userId: {}\nproduct/productId: {}\nreview/score: {}\n"
    return "\n".join(record_template.format(*rating) for rating in ratings)


def stop(*_):
    raise OSError("stopped")


@pytest.fixture
def dumps(tmp_path):
    write_file(
        tmp_path / "dumps" / "c" / "good",
        format_raw_reviews(("ann", "rod", 5), ("ann", "nut", 2), ("bob", "rod", 4)),
    )
    write_file(
        tmp_path / "dumps" / "c" / "bad",
        format_raw_reviews(("cy", "rod", 3), ("cy", "nut", "five")),
    )
    write_file(tmp_path / "dumps" / "kept" / "blank", "no record here\n")
    return RawFiles(str(tmp_path / "dumps"))


@pytest.fixture(scope="module")
def reviews(spark):
    rod_reviews = [
        make_review(
            f"u{n}",
            "rod",
            4.0,
            title="Rod",
            user_name=f"User {n}",
            review_time=86_400 * n,
        )
        for n in range(10)
    ]
    nut_review = make_review(
        "u1", "nut", 5.0, title="Nut (M6)", user_name="User 1", review_time=1_000_000
    )
    return make_reviews_df(spark, [*rod_reviews, nut_review])


def test_conversion_writes_only_valid_dumps_and_reports_on_all(spark, dumps, tmp_path):
    write_file(
        tmp_path / "out" / "csv" / "category=c" / "file_name=bad" / "stale.csv",
        "product_id\nstale\n",
    )
    converted_df, report_df = ingest.convert_dumps(spark, dumps, str(tmp_path / "out"))
    assert collect_sorted_rows(report_df) == [
        ("c", "bad", None, "malformed number in line 7"),
        ("c", "good", 3, None),
        ("kept", "blank", 0, None),
    ]
    assert collect_sorted_rows(converted_df, "file_name") == [("good",)] * 3
    csv_by_partition = {
        path.parent.name: path.read_text()
        for path in (tmp_path / "out" / "csv").rglob("*.csv")
    }
    assert csv_by_partition.keys() == {"file_name=good", "file_name=blank"}
    assert (
        csv_by_partition["file_name=blank"].splitlines()
        == csv_by_partition["file_name=good"].splitlines()[:1]
    )


def test_validation_reports_malformed_lines(spark, dumps, tmp_path):
    ingest.validate_dumps(spark, dumps, str(tmp_path / "out"))
    malformed_lines = read_csv_rows(tmp_path / "out" / "malformed_lines" / "category=c")
    assert malformed_lines == [
        {"file_name": "bad", "line_no": "7", "line": "review/score: five"}
    ]


def test_reload_is_idempotent_and_preserves_other_category_partitions(
    spark, dumps, tmp_path
):
    table_path = str(tmp_path / "reviews")
    existing_df = table(
        spark,
        "reviews",
        [make_review("u", "p"), make_review("u", None, category="kept")],
    )
    assert ingest.write_review_table(existing_df, table_path) == 2
    original_mtimes = get_file_mtimes(tmp_path / "reviews" / "category=kept")
    assert ingest.ingest_reviews(spark, dumps, table_path) == 5
    assert collect_sorted_rows(ingest.reload_from_dumps(spark, dumps, table_path)) == [
        ("c", True, 5, 3, 2),
        ("kept", False, 1, 1, 0),
    ]
    assert (
        original_mtimes
        and get_file_mtimes(tmp_path / "reviews" / "category=kept") == original_mtimes
    )


def test_load_distinguishes_invalid_category_from_missing_data(spark, tmp_path):
    raw_df = table(
        spark,
        "reviews",
        [
            make_review("u", "p"),
            make_review(None, "p"),
            make_review("u", "p", category="d"),
        ],
    )
    ingest.write_review_table(raw_df, str(tmp_path / "parquet"))
    write_file(
        tmp_path / "csv" / "c" / "reviews.csv",
        "user_id,product_id,rating\nu,p,5\n,p,5\n",
    )
    write_file(
        tmp_path / "csv" / "d" / "not really compressed.csv.gz",
        "reading this would fail",
    )
    for file_format in ("parquet", "csv"):
        root = str(tmp_path / file_format)
        loaded_df = ingest.load_category(spark, root, "c", ["c", "e"], file_format)
        assert collect_sorted_rows(loaded_df, "category", "user_id") == [("c", "u")]
        with pytest.raises(ingest.InvalidCategoryError):
            ingest.load_category(spark, root, "d", ["c", "e"], file_format)
        with pytest.raises(ingest.MissingDataError):
            ingest.load_category(spark, root, "e", ["c", "e"], file_format)

    views = table(spark, "category string", [("c",), ("c",), ("d",), ("e",), (None,)])
    allowed_categories = table(spark, "category string", [("c",), ("e",)])
    assert collect_sorted_rows(
        ingest.load_requested_categories(
            spark, views, allowed_categories, str(tmp_path / "csv")
        )
    ) == [
        (None, "invalid", 1, None),
        ("c", "ok", 2, 1),
        ("d", "invalid", 1, None),
        ("e", "missing", 1, None),
    ]


def test_audit_writes_dropped_rows_unchanged(spark, tmp_path):
    ingest.audit_cleaning(
        table(spark, "reviews", [make_review("u", "p"), make_review(None, "p", 3.7)]),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "dropped")), "rating", "outcome"
    ) == [(3.7, "null_user")]


def test_user_pages_write_history_and_recommendations_of_viewed_users(
    spark, reviews, tmp_path
):
    labels = ["User 1 (u1)", "Old name (u1)", "Newcomer (u99)", "cut short (u"]
    views = table(
        spark,
        "page_views",
        [(n, None, "c", "user", label) for n, label in enumerate(labels)],
    )
    pages_df = pages.user_pages(views, reviews, str(tmp_path))
    assert collect_sorted_rows(pages_df, "view_id", "rating_text") == [
        (0, "4.5/5"),
        (1, "4.5/5"),
        (2, "N/A"),
        (3, "N/A"),
    ]
    history = read_csv_rows(tmp_path / "user_histories" / "category=c")
    assert [(row["user_id"], row["date"]) for row in history] == [
        ("u1", "12/01/1970"),
        ("u1", "02/01/1970"),
    ]
    recommendations = read_csv_rows(tmp_path / "recommendations" / "category=c")
    actual = sorted(
        (row["user_id"], row["rank"], row["source"]) for row in recommendations
    )
    assert actual == [("u1", "1", "als"), ("u1", "2", "als"), ("u99", "1", "popular")]


def test_product_pages_write_reviews_and_suggestions_of_viewed_products(
    spark, reviews, tmp_path
):
    views = table(spark, "page_views", [(1, None, "c", "product", "Nut (M6) (nut)")])
    pages_df = pages.product_pages(views, reviews, str(tmp_path))
    assert collect_sorted_rows(pages_df, "title", "similar_ids") == [
        ("Nut (M6)", ["rod"])
    ]
    assert [
        row["user_name"]
        for row in read_csv_rows(tmp_path / "product_reviews" / "category=c")
    ] == ["User 1"]
    (suggestion,) = read_csv_rows(tmp_path / "similar_products" / "category=c")
    assert list(suggestion.values()) == ["nut", "1", "rod", "Rod", "10", "4.0"]


def test_overview_pages_write_one_sorted_file_per_export(
    reviews, like_a_cluster, tmp_path
):
    pages.overview_pages(reviews, str(tmp_path))
    (histogram,), (top_products,), (sample,) = (
        [path.read_text().splitlines() for path in (tmp_path / name).rglob("*.csv")]
        for name in ("rating_distribution", "top_products", "review_sample")
    )
    assert histogram == ["rating,count", "1,0", "2,0", "3,0", "4,10", "5,1"]
    assert top_products[1:] == ["1,nut,Nut (M6),1,5.0", "2,rod,Rod,10,4.0"]
    assert len(sample) == 12
