"""Tests for the physical plan properties that the operators rely on to scale."""

import contextlib
import io
import re

import pytest
from starsift.operators import joins, rankings, stats
from starsift.operators.histories import user_history
from starsift.operators.indexes import indexed_ratings
from starsift.operators.review_quality import most_helpful_reviews
from starsift.operators.sampling import sample_reviews
from starsift.operators.selection import exclude_products
from starsift.plans.ingest import load_category, write_review_table
from starsift.queries.directories import RATING_MATRIX_SQL
from starsift.queries.inputs import load_clean_reviews
from starsift.queries.reports import SIMILAR_PRODUCTS_SQL
from tests.builders import make_review, table
from tests.compare import assert_matches_sql


@pytest.fixture
def reviews(spark, configure, awkward_data):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    return load_clean_reviews(spark, awkward_data)


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def test_ranking_prunes_columns_and_applies_group_limit_before_shuffle(reviews):
    plan = get_physical_plan(rankings.popular_products(reviews))
    assert "review_text" not in plan and "Python" not in plan
    assert re.search(
        r"PushedFilters: \[.*IsNotNull\(product_id\).*IsNotNull\(user_id\)", plan
    )
    assert re.search(
        r"Exchange hashpartitioning\(category#\d+, \d+\).*\n.*WindowGroupLimit .*Partial",
        plan,
    )


def test_id_filter_is_pushed_down_to_scan(reviews):
    assert "EqualTo(user_id,U1)" in get_physical_plan(stats.user_stats(reviews, "U1"))


def test_load_category_prunes_partitions(spark, reviews, tmp_path):
    write_review_table(reviews, str(tmp_path))
    plan = get_physical_plan(load_category(spark, str(tmp_path), "Garden", ["Garden"]))
    assert re.search(r"PartitionFilters: \[[^]]*Garden", plan)


@pytest.mark.parametrize("max_list_rows", [20, 10_000])
def test_user_history_shuffles_reviews_once(reviews, like_a_cluster, max_list_rows):
    plan = get_physical_plan(user_history(reviews, max_list_rows=max_list_rows))
    assert re.findall(r" Exchange (\w+)", plan) == ["rangepartitioning"]


def count_scanned_files(df, column):
    """Execute `df` and return the number of files read by the scan that outputs `column`."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if column in leaf.schema().fieldNames()
    )
    return scan.metrics().apply("numFiles").value()


def test_sampling_reads_full_rows_from_required_files_only(spark, configure, tmp_path):
    raw_df = table(
        spark,
        "reviews",
        [make_review(str(n), "p", category="cd"[n // 100]) for n in range(110)],
    )
    raw_df.coalesce(1).write.option("maxRecordsPerFile", 10).parquet(
        str(tmp_path / "reviews.parquet")
    )
    configure({"spark.sql.adaptive.enabled": False})
    sample_df = sample_reviews(load_clean_reviews(spark, str(tmp_path)), 15)
    assert (
        sample_df.count() == 25 and count_scanned_files(sample_df, "review_text") == 3
    )


def sum_up_cold_products(reviews):
    hot_products_df = reviews.filter("user_id = xxhash64(0L)").select("product_id")
    return (
        exclude_products(reviews, hot_products_df)
        .groupBy("product_id")
        .agg({"user_id": "max"})
    )


@pytest.mark.parametrize(
    ("operator", "n_rows"),
    [(most_helpful_reviews, 4_001), (sum_up_cold_products, 4_000)],
)
def test_skew_join_applies_next_to_aggregation(
    spark, configure, like_a_cluster, operator, n_rows
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
        }
    )
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "string(id % 1) AS category",
        "IF(id % 10 < 9, 'hot', string(id)) AS product_id",
        "string(xxhash64(id)) AS user_id",
        "5F AS rating",
        "id AS review_time",
        "'' AS review_summary",
        "IF(id = 0, '2/2', '1/2') AS helpfulness",
    )
    result_df = operator(skewed_df)
    assert len(result_df.collect()) == n_rows
    assert "skew=true" in get_physical_plan(result_df)


def test_large_aggregates_use_shuffle_join_with_same_result(
    reviews, awkward_data, like_a_cluster, monkeypatch
):
    assert "Broadcast" in get_physical_plan(rankings.similar_products(reviews))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr("starsift.operators.ordering.UNSLICED_ROWS", 0)
    for operator, sql in [
        (rankings.similar_products, SIMILAR_PRODUCTS_SQL),
        (indexed_ratings, RATING_MATRIX_SQL),
    ]:
        result_df = operator(reviews)
        assert "Broadcast" not in get_physical_plan(result_df)
        assert_matches_sql(result_df, sql, awkward_data)
