"""Tests for model training. Fitted factors have no fixed values, so these check optimality conditions and accuracy."""

from collections import defaultdict

import numpy as np
import pytest

from starsift.kernels import solve_non_negative
from starsift.model.baseline import fit_rating_biases
from starsift.operators.selection import select_interactions
from starsift.queries import stored_model, training
from starsift.queries.inputs import (
    INDEXES_SQL,
    REVIEWS_AND_DELIVERIES_SQL,
    load_clean_deliveries,
    load_stored_model,
    load_clean_reviews,
    explode_by_side_sql,
)
from tests.builders import make_review, make_reviews_df
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_rows


def collect_factor_vectors(model):
    return {
        (row.category, row.side, row.entity_id): np.array(row.factors)
        for row in model.collect()
    }


def compute_normalized_rmse(vectors, ratings):
    errors = [
        vectors[category, "user", user] @ vectors[category, "product", product] - rating
        for category, user, product, rating in ratings
    ]
    return np.sqrt(np.mean(np.square(errors))) / np.std(
        [rating for *_, rating in ratings]
    )


def group_ratings_by_user(vectors, ratings):
    """Map each user to (product factor matrix, ratings), skipping products that have no factor vector."""
    rows_by_user = defaultdict(list)
    for category, user, product, rating in ratings:
        if (category, "product", product) in vectors:
            rows_by_user[category, "user", user].append(
                [*vectors[category, "product", product], rating]
            )
    return {
        user: (np.array(rows)[:, :-1], np.array(rows)[:, -1])
        for user, rows in rows_by_user.items()
    }


def compute_kkt_residual(vector, product_factors, ratings):
    """Return the KKT residual, which is zero iff `vector` is the non-negative minimiser of the regularised loss."""
    gradient = (
        product_factors.T @ (product_factors @ vector - ratings) / len(ratings)
        + 0.1 * vector
    )
    return np.abs(np.minimum(vector, gradient)).max()


def assert_well_fitted(model, reviews):
    vectors = collect_factor_vectors(model)
    ratings = collect_sorted_rows(select_interactions(reviews))
    factors = np.array(list(vectors.values()))
    assert (
        factors.shape[1] == 10 and np.isfinite(factors).all() and (factors >= 0).all()
    )
    for user, user_data in group_ratings_by_user(vectors, ratings).items():
        assert compute_kkt_residual(vectors[user], *user_data) < 1e-3
    assert compute_normalized_rmse(vectors, ratings) < 0.55


@pytest.fixture(scope="module")
def model(spark, sample_data):
    return training.train_rating_model(spark, sample_data)


def test_trained_model_is_indexed_optimal_and_accurate(spark, sample_data, model):
    assert_matches_sql(
        model.drop("factors"),
        f"SELECT * EXCLUDE (n_ratings) FROM {INDEXES_SQL}",
        sample_data,
    )
    assert_well_fitted(model, load_clean_reviews(spark, sample_data))


def test_feed_predictions_outperform_mean_baseline(spark, sample_data, model):
    predictions = training.predict_feed_ratings(spark, sample_data).toPandas()
    vectors = collect_factor_vectors(model)
    expected = {
        row.delivery_id: vectors[user] @ vectors[product]
        for row in load_clean_deliveries(
            spark, sample_data, "user_id", "product_id"
        ).collect()
        if (user := (row.category, "user", row.user_id)) in vectors
        and (product := (row.category, "product", row.product_id)) in vectors
    }
    assert dict(zip(predictions.delivery_id, predictions.prediction)) == pytest.approx(
        expected, abs=1e-3
    )
    assert predictions.delivery_id.is_unique and len(predictions) > 1_000
    assert np.sqrt(
        np.mean((predictions.prediction - predictions.rating) ** 2)
    ) < 0.85 * predictions.rating.std(ddof=0)


def test_retraining_covers_reviews_and_feed_and_flags_new_entities(spark, sample_data):
    model = training.retrain_with_feed(spark, sample_data)
    expected_sql = f"""
        SELECT category, side, entity_id, count(*) AS n_ratings, count(factors) = 0 AS is_new
        FROM {explode_by_side_sql(REVIEWS_AND_DELIVERIES_SQL)} LEFT JOIN saved_factors USING (category, side, entity_id)
        GROUP BY ALL"""
    assert_matches_sql(model.drop("factors"), expected_sql, sample_data)
    ratings_sql = f"SELECT category, user_id, product_id, rating FROM {REVIEWS_AND_DELIVERIES_SQL}"
    assert (
        compute_normalized_rmse(
            collect_factor_vectors(model),
            connect_duckdb(sample_data).sql(ratings_sql).fetchall(),
        )
        < 0.55
    )


def test_default_grid_search_selects_best_of_six_candidates(spark, sample_data):
    rows = training.tune_rating_model(spark, sample_data).collect()
    assert [row[:2] for row in rows] == [
        (rank, reg_param) for rank in (5, 10) for reg_param in (0.03, 0.1, 0.3)
    ]
    (best,) = (row for row in rows if row.is_best)
    assert best.rmse == min(row.rmse for row in rows) < 0.9 * best.baseline_rmse


def test_folded_in_vectors_minimise_loss(spark, awkward_data):
    vectors = collect_factor_vectors(load_stored_model(spark, awkward_data))
    ratings = collect_sorted_rows(
        select_interactions(
            load_clean_deliveries(
                spark, awkward_data, "user_id", "product_id", "rating"
            )
        )
    )
    new_users = {
        user: user_data
        for user, user_data in group_ratings_by_user(vectors, ratings).items()
        if user not in vectors
    }
    rows = stored_model.fold_in_new_users(spark, awkward_data).collect()
    folded_in = {(row.category, "user", row.user_id): row for row in rows}
    assert new_users and folded_in.keys() == new_users.keys()
    for user, (product_factors, user_ratings) in new_users.items():
        vector = np.array(folded_in[user].factors)
        assert folded_in[user].n_ratings == len(user_ratings)
        assert compute_kkt_residual(vector, product_factors, user_ratings) < 1e-9
        squared_error_sum = np.sum((product_factors @ vector - user_ratings) ** 2)
        assert folded_in[user].loss == pytest.approx(
            squared_error_sum + 0.1 * len(user_ratings) * vector @ vector
        )


def test_solver_handles_ill_conditioned_systems():
    rng = np.random.default_rng(0)
    design_matrices = rng.normal(size=(500, 3, 10)) * rng.choice(
        [0.01, 1, 30], (500, 1, 1)
    )
    gram = design_matrices.transpose(0, 2, 1) @ design_matrices + 0.1 * np.eye(10)
    rhs = rng.normal(size=(500, 10))
    rhs[0] = 0
    solution = solve_non_negative(gram, rhs)
    assert (
        np.abs(
            np.minimum(solution, np.einsum("nij,nj->ni", gram, solution) - rhs)
        ).max()
        < 1e-8
    )


def assert_biases_converged(biases_df, ratings):
    bias_rows = {
        (row.category, row.side, row.entity_id): row for row in biases_df.collect()
    }
    residuals_by_entity = defaultdict(list)
    ratings_by_category = defaultdict(list)
    for category, user, product, rating in ratings:
        ratings_by_category[category].append(rating)
        pair = (category, "user", user), (category, "product", product)
        for entity, other_entity in (pair, pair[::-1]):
            residuals_by_entity[entity].append(
                rating - bias_rows[entity].category_mean - bias_rows[other_entity].bias
            )
    assert bias_rows.keys() == residuals_by_entity.keys()
    for entity, residuals in residuals_by_entity.items():
        assert bias_rows[entity].n_ratings == len(residuals)
        assert bias_rows[entity].category_mean == pytest.approx(
            np.mean(ratings_by_category[entity[0]])
        )
        assert bias_rows[entity].bias == pytest.approx(
            sum(residuals) / (len(residuals) + 5), abs=0.001
        )


def test_biases_converge(spark, awkward_data):
    ratings = collect_sorted_rows(
        select_interactions(load_clean_reviews(spark, awkward_data))
    )
    assert_biases_converged(training.rating_bias_baseline(spark, awkward_data), ratings)


def test_biases_converge_with_dominant_pair_and_infinite_rating_in_other_category(
    spark,
):
    raw_rows = [
        make_review(f"u{n % 7}", f"p{n % 5}", 1.0 + n % 4) for n in range(60)
    ] + [make_review("u0", "p0", 5.0)] * 2_000
    reviews = make_reviews_df(
        spark, [*raw_rows, make_review("u", "p", float("inf"), category="broken")]
    )
    biases_df = fit_rating_biases(reviews)
    assert_biases_converged(
        biases_df.where("category = 'c'"),
        collect_sorted_rows(select_interactions(reviews.where("category = 'c'"))),
    )
    assert collect_sorted_rows(biases_df.where("category = 'broken'"), "bias") == [
        (None,),
        (None,),
    ]
