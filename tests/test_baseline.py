"""Tests for the shuffle cost and convergence of the iterative bias solver."""

from starsift.model.baseline import fit_rating_biases
from starsift.operators.selection import select_interactions
from starsift.queries.inputs import load_clean_reviews
from tests.builders import make_review, make_reviews_df
from tests.compare import collect_sorted_rows
from tests.test_training import assert_biases_converged
from tests.traffic import recorded_stages


def test_ratings_are_not_reshuffled_every_iteration(spark, sample_data, like_a_cluster):
    reviews = load_clean_reviews(spark, sample_data)
    n_pairs = reviews.select("category", "user_id", "product_id").distinct().count()
    with recorded_stages(spark) as stages:
        assert_biases_converged(
            fit_rating_biases(reviews),
            collect_sorted_rows(select_interactions(reviews)),
        )
    assert sum(stage.shuffled_rows >= n_pairs for stage in stages) <= 3


def test_biases_converge_with_chunked_adjacency_lists(spark, monkeypatch):
    monkeypatch.setattr("starsift.operators.chunks.CHUNK_ROWS", 2)
    reviews = make_reviews_df(
        spark, [make_review(f"u{n % 7}", f"p{n % 5}", 1.0 + n % 4) for n in range(60)]
    )
    assert_biases_converged(
        fit_rating_biases(reviews), collect_sorted_rows(select_interactions(reviews))
    )
