"""Tests for recommendation explanations for users with long review histories."""

from starsift.model.explanations import explain_lists
from starsift.queries.stored_model import (
    EXPLAINED_RECOMMENDATIONS_SQL,
    explain_recommendations,
)
from tests.compare import assert_matches_sql
from tests.traffic import recorded_stages


def test_no_stage_materializes_all_pairwise_comparisons(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    products = spark.range(4_000, numPartitions=1).selectExpr(
        "'c' AS category", "id", "string(id) AS product_id"
    )
    model = products.selectExpr(
        "category",
        "'product' side",
        "product_id entity_id",
        "array(1F, float(id)) factors",
    )
    reviews = products.selectExpr("*", "'u' AS user_id", "5F AS rating")

    def measure_memory_bytes(n_recommendations):
        recommendations = reviews.filter(f"id < {n_recommendations}").selectExpr(
            "*", "int(id + 1) AS rank"
        )
        explained_df = explain_lists(recommendations, model, reviews)
        with recorded_stages(spark) as stages:
            assert (
                sum(row.because_id is not None for row in explained_df.collect())
                == n_recommendations
            )
        return sum(stage.memory_bytes for stage in stages)

    assert measure_memory_bytes(400) < 1.2 * measure_memory_bytes(4)


def test_chunked_histories_produce_same_explanations(spark, awkward_data, monkeypatch):
    monkeypatch.setattr("starsift.operators.chunks.CHUNK_ROWS", 2)
    assert_matches_sql(
        explain_recommendations(spark, awkward_data),
        EXPLAINED_RECOMMENDATIONS_SQL,
        awkward_data,
    )
