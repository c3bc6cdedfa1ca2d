"""Tests for cell-based nearest-neighbor search over a large block of unit vectors. The vectors are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from starsift.kernels import as_vectors, top_k_in_block
from starsift.model.scoring import nearest_products
from tests.builders import table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.traffic import recorded_stages


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def search(queries, min_scores, item_vectors, ids, k):
    key_columns = dict.fromkeys(
        ["category", "query_id", "block"], np.arange(len(queries))
    )
    no_exclusions = pa.nulls(len(queries), pa.list_(pa.string()))
    query_table = pa.table(
        {
            **key_columns,
            "vector": as_vectors(queries),
            "floor": min_scores,
            "skip": no_exclusions,
        }
    )
    return top_k_in_block(
        query_table,
        pa.table({"item_id": ids, "item_vector": as_vectors(item_vectors)}),
        k,
        9,
    )


@pytest.mark.parametrize(("width", "k"), [(1, 11), (3, 1), (10, 11), (10, 700)])
def test_cell_search_matches_brute_force_with_duplicate_and_parallel_vectors(width, k):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(7_000, width))
    vectors[::5] = vectors[0]
    vectors[1::5] = (vectors[1] * rng.uniform(1, 9, (1_400, 1))).astype(np.float32)
    item_vectors = normalize_vectors(vectors)
    ids = np.array([f"{n % 6_000:04}" for n in rng.permutation(7_000)])
    scores = (item_vectors[:100] @ item_vectors.T).round(9)
    min_scores = np.where(
        rng.random(100) < 0.5, -np.inf, np.sort(scores, axis=1)[:, -4]
    )
    min_scores[2] = 1.5
    for query, matches in enumerate(
        search(item_vectors[:100], min_scores, item_vectors, ids, k)[
            "matches"
        ].to_pylist()
    ):
        top_k = [
            item
            for item in np.lexsort((ids, -scores[query]))[:k]
            if scores[query, item] >= min_scores[query]
        ]
        assert [(m["item_id"], -m["demerit"]) for m in matches] == [
            (ids[item], scores[query, item]) for item in top_k
        ]


def test_peak_memory_does_not_grow_with_five_times_more_vectors():
    def measure_peak_bytes(n):
        item_vectors = normalize_vectors(np.random.default_rng(n).random((n, 10)))
        ids = pa.array(map(str, range(n)))
        tracemalloc.start()
        try:
            search(item_vectors, np.full(n, -np.inf), item_vectors, ids, 11)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(5_000) > measure_peak_bytes(25_000)


def test_large_category_is_searched_with_bounded_shuffle(spark):
    vectors = (
        np.random.default_rng(3).random((12_000, 10)).astype(np.float32).astype(float)
    )
    rows = [
        ("c", "product", f"{n:05}", vector.tolist()) for n, vector in enumerate(vectors)
    ]
    model = table(
        spark,
        "saved_factors",
        [*rows, ("c", "product", "zero", [0.0] * 10), ("c", "product", "none", None)],
    )
    with recorded_stages(spark) as stages:
        neighbors = collect_sorted_rows(nearest_products(model, k=2))
    assert len(neighbors) == 2 * len(vectors)
    cosines = normalize_vectors(vectors[:50]) @ normalize_vectors(vectors).T
    expected = [
        ("c", f"{anchor:05}", rank, f"{neighbor:05}", float(cosines[anchor, neighbor]))
        for anchor in range(50)
        for rank, neighbor in enumerate(np.argsort(-cosines[anchor])[1:3], 1)
    ]
    assert_same_rows(neighbors[:100], expected)
    assert sum(stage.shuffled_rows for stage in stages) < 3 * len(vectors)
