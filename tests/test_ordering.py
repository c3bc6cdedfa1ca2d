"""Tests for row numbering, top-k selection and sampling on groups that span many partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.operators import ordering
from starsift.operators.histories import user_history
from starsift.operators.ordering import add_row_numbers, top_per_group
from starsift.operators.sampling import sample_reviews
from starsift.queries.inputs import load_clean_reviews
from starsift.queries.reports import export_review_sample
from starsift.sources.exports import export_csv
from starsift.sources.scratch import materialize
from tests.builders import read_csv_rows, make_review, make_reviews_df, table
from tests.compare import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("unsliced_rows", [0, 1_000])
def test_row_numbers_are_contiguous_across_partitions(
    spark, monkeypatch, unsliced_rows
):
    monkeypatch.setattr(ordering, "UNSLICED_ROWS", unsliced_rows)
    rng = random.Random(1)
    rows = [(rng.choice("aaaabbc"), key) for key in rng.sample(range(10_000), 500)]
    numbered_df = add_row_numbers(
        table(spark, "name string, key int", rows),
        [F.desc("key")],
        overall=[],
        place=["name"],
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1]))
    names = [name for name, _ in sorted_rows]
    assert_same_rows(
        collect_sorted_rows(numbered_df),
        [(*row, n, n - names.index(row[0])) for n, row in enumerate(sorted_rows)],
    )


@pytest.mark.parametrize("k", [3, 1_200])
def test_top_per_group_with_small_and_large_k(spark, k):
    df = spark.range(3_000).selectExpr("id % 2 AS parity", "id")
    expected = [(parity, 2 * i + parity, i + 1) for parity in (0, 1) for i in range(k)]
    assert collect_sorted_rows(top_per_group(df, ["parity"], ["id"], k)) == expected


@pytest.mark.parametrize("max_list_rows", [20, 10_000])
def test_exported_histories_are_complete_and_sorted(spark, tmp_path, max_list_rows):
    rng = random.Random(2)
    timestamps = [None, -5, *[100] * 30, *range(90, 110), *range(10**5, 10**6, 45_000)]
    users = [rng.choice(["hot", f"a{n % 20}", f"z{n % 20}"]) for n in range(600)]
    raw_reviews = [
        make_review(user, f"p{n}", review_time=rng.choice(timestamps))
        for n, user in enumerate(users)
    ]
    histories = user_history(
        materialize(make_reviews_df(spark, raw_reviews)), max_list_rows=max_list_rows
    )
    export_csv(histories, str(tmp_path / "out"))

    user_timestamps = [
        (row["user_id"], -99 if row["review_time"] is None else row["review_time"])
        for row in raw_reviews
    ]
    expected = [
        (user, 1 + sum(u == user and t > timestamp for u, t in user_timestamps))
        for user, timestamp in user_timestamps
    ]
    exported_rows = read_csv_rows(tmp_path / "out" / "category=c")
    assert [(row["user_id"], int(row["position"])) for row in exported_rows] == sorted(
        expected
    )
    assert {row["product_id"]: int(row["position"]) for row in exported_rows} == {
        f"p{n}": expected[n][1] for n in range(600)
    }
    files_with_hot_user = sum(
        "\nhot," in path.read_text() for path in (tmp_path / "out").rglob("*.csv")
    )
    assert (files_with_hot_user > 1) == (max_list_rows == 20)


@pytest.mark.parametrize("ordered", [False, True])
def test_samples_have_exact_requested_size(spark, ordered):
    category_sizes = {"large": 3_000, "exact": 25, "small": 4}
    raw_reviews = [
        make_review("u", f"p{n:04}", category=name)
        for name, size in category_sizes.items()
        for n in range(size)
    ]
    sample = collect_sorted_rows(
        sample_reviews(make_reviews_df(spark, raw_reviews), 25, ordered),
        "category",
        "product_id",
    )
    assert Counter(category for category, _ in set(sample)) == {
        "large": 25,
        "exact": 25,
        "small": 4,
    }
    assert len(sample) == 54
    assert (max(product for _, product in sample) == "p0024") == ordered


def test_exported_sample_includes_all_reviews_of_small_categories(spark, awkward_data):
    clean_rows = collect_sorted_rows(load_clean_reviews(spark, awkward_data))
    expected = [
        (category, *(None if value == "" else value for value in rest))
        for category, *rest in clean_rows
    ]
    assert_same_rows(
        collect_sorted_rows(export_review_sample(spark, awkward_data)), expected
    )
