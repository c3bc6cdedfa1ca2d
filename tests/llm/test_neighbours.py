import numpy as np
import pytest

from starsift.llm.kd_tree import KdTree
from starsift.llm.neighbours import (
    Shard,
    build_index,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.builders import NAN, table
from tests.compare import assert_same_rows, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(n_rows, spread):
    rng = np.random.default_rng(1)
    return rng.standard_normal((30, 48))[
        rng.integers(30, size=n_rows)
    ] + spread * rng.standard_normal((n_rows, 48))


def pairwise_cosine_similarity(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(vectors))


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.95, 8, 15.507), (0.5, 7, 6.346)],
)
def test_chi_square_quantile_matches_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


@pytest.mark.parametrize("n_points", [1, 40, 1_000])
def test_kd_tree_yields_all_points_in_distance_order(n_points):
    points = np.random.default_rng(2).integers(6, size=(n_points, 4)).astype(float)
    distances = ((points - 1.3) ** 2).sum(axis=1)
    visited = []
    for indices, lower_bound in KdTree(points).nearest_first(np.full(4, 1.3)):
        visited += indices.tolist()
        assert np.delete(distances, visited).min(initial=np.inf) >= lower_bound - 1e-9
    assert (
        sorted(visited) == list(range(n_points))
        and (np.diff(distances[visited]) > -1e-9).all()
    )


def test_early_termination_skips_most_vectors_in_tight_clusters():
    vectors = make_clustered_vectors(3_000, 0.2)
    shard = Shard(
        np.arange(3_000), vectors, np.random.default_rng(3).standard_normal((48, 8))
    )
    results = [
        shard.search(i, vectors[i], -np.inf, 5, chi_square_quantile(0.98, 8))[0]
        for i in range(50)
    ]
    ground_truth = np.argsort(-pairwise_cosine_similarity(vectors)[:50])[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, results)
            ]
        )
        >= 0.97
    )
    assert shard.n_verified < 0.1 * 50 * 3_000


@pytest.mark.parametrize("spread", [0.3, 30])
def test_recall_across_cells_shards_and_query_blocks(spark, like_a_cluster, spread):
    vectors = make_clustered_vectors(1_500, spread)
    vectors[1_000:] = vectors[1_000]
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(df, shard_rows=200, sample_rows=400)
    assert (
        index.rows.count() == 1_500
        and len(index.cells) > 2
        and index.n_shards.max() > 1
    )

    results = collect_sorted_rows(
        nearest_neighbours(index, df.filter("vec_id % 20 = 0"), 5, block_rows=30)
    )
    exact_scores = pairwise_cosine_similarity(vectors)
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 1_500, 20) for rank in range(1, 6)
    ]
    assert all(
        score == pytest.approx(exact_scores[query_id, vec_id], abs=1e-12)
        for query_id, _, vec_id, score in results
    )
    assert (
        np.mean(
            [
                score >= np.sort(exact_scores[query_id])[-5] - 1e-12
                for query_id, _, _, score in results
            ]
        )
        >= 0.95
    )
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 1_400] == list(
        range(1_000, 1_005)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("-inf")],
    ]
    valid_rows = [
        (0, [1e200, 0.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (3, [-1e-200]),
        (2, [1.0, 1.0]),
        (2, [0.0, 1.0]),
    ]
    df = table(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    df = df.selectExpr("*", "'x' AS cell", "'x' AS score", "'x' AS query_id")
    result_df = nearest_neighbours(
        build_index(df), df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(0, 1, 1, 0.5**0.5), (0, 2, 2, 0.5**0.5), (0, 3, 3, -1.0)],
    )
    assert nearest_neighbours(build_index(df.limit(0)), df, 5).count() == 0
