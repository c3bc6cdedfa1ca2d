"""Test the graph operators against brute force on graphs with hubs, long chains and overlapping user/product ids."""

import random
from collections import Counter, defaultdict

import pytest

from starsift.operators import co_reviews, graph
from starsift.operators.co_reviews import co_reviewed_products
from starsift.operators.graph import connected_components, compute_k_core, links
from starsift.queries.graph import dense_rating_core, rating_graph_components
from starsift.queries.inputs import load_clean_reviews
from tests.builders import make_review, make_reviews_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.traffic import recorded_stages


def edges_to_reviews(spark, edges):
    return make_reviews_df(
        spark,
        [
            make_review(user, product, category=category)
            for category, user, product in edges
        ],
    )


def get_endpoints(edge):
    category, user, product = edge
    return (category, "user", user), (category, "product", product)


def components_by_flood_fill(edges):
    component_by_node = {}
    for edge in edges:
        merged = set().union(
            *(component_by_node.get(node, {node}) for node in get_endpoints(edge))
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    for node, component in component_by_node.items():
        products = [entity for _, side, entity in component if side == "product"]
        yield (*node, min(products), len(component) - len(products), len(products))


def k_core_by_peeling(edges, min_degree):
    edges = set(edges)
    initial_degrees = degrees = Counter(
        node for edge in edges for node in get_endpoints(edge)
    )
    while min(degrees.values(), default=min_degree) < min_degree:
        edges = {
            edge
            for edge in edges
            if all(degrees[node] >= min_degree for node in get_endpoints(edge))
        }
        degrees = Counter(node for edge in edges for node in get_endpoints(edge))
    return [(*node, degree, initial_degrees[node]) for node, degree in degrees.items()]


def brute_force_top_k_neighbors(edges, k):
    users_by_product = defaultdict(set)
    for category, user, product in edges:
        users_by_product[category, product] |= {user} - {"unknown"}
    for (category, anchor), anchor_users in users_by_product.items():
        candidates = {
            product: users
            for (product_category, product), users in users_by_product.items()
            if product_category == category
        }
        overlaps = [
            (-len(anchor_users & users), product, len(anchor_users | users))
            for product, users in candidates.items()
        ]
        top_k = sorted(entry for entry in overlaps if entry[0] and entry[1] != anchor)[
            :k
        ]
        for rank, (negated_overlap, product, union_size) in enumerate(top_k, 1):
            yield category, anchor, rank, product, -negated_overlap, -negated_overlap / union_size


def make_chain_edges(category, length, rng):
    node_ids = [str(number) for number in rng.sample(range(1_000, 9_000), length + 1)]
    return [
        (category, node_ids[i], node_ids[i + offset])
        for i in range(length)
        for offset in (0, 1)
    ]


@pytest.mark.parametrize("task_edges", [0, 40, 10_000])
def test_connected_components_match_brute_force(spark, task_edges):
    rng = random.Random(1)
    random_edges = [
        (rng.choice("ab"), str(rng.randrange(90)), str(rng.randrange(90)))
        for _ in range(150)
    ]
    edges = (
        random_edges
        + make_chain_edges("a", 120, rng)
        + [("b", "unknown", str(number)) for number in range(40)]
    )
    assert_same_rows(
        collect_sorted_rows(
            connected_components(edges_to_reviews(spark, edges), task_edges)
        ),
        components_by_flood_fill(edges),
    )


@pytest.mark.parametrize(
    ("min_links", "task_edges", "chain_length"),
    [(2, 10_000, 400), (3, 50, 3), (40, 10_000, 3)],
)
def test_k_core_matches_brute_force(spark, min_links, task_edges, chain_length):
    rng = random.Random(2)
    edges = [
        (rng.choice("ab"), str(rng.randrange(30)), str(rng.randrange(30)))
        for _ in range(330)
    ]
    edges += make_chain_edges("a", chain_length, rng)
    k_core_df = compute_k_core(edges_to_reviews(spark, edges), min_links, task_edges)
    assert_same_rows(
        collect_sorted_rows(k_core_df), k_core_by_peeling(edges, min_links)
    )


def test_k_core_peels_long_chains_in_one_pass_regardless_of_batch_count(
    spark, monkeypatch
):
    degree_calls = []
    original_degrees = graph._degrees
    monkeypatch.setattr(
        graph,
        "_degrees",
        lambda *args: degree_calls.append(1) or original_degrees(*args),
    )
    chain_edges = make_chain_edges("a", 400, random.Random(3))
    edges = [
        (category, f"{n} {user}", f"{n} {product}")
        for n in range(8)
        for category, user, product in chain_edges
    ]
    assert compute_k_core(
        edges_to_reviews(spark, edges), min_links=2, task_edges=1_000
    ).isEmpty()
    assert len(degree_calls) == 2


def test_k_core_subtracts_edge_once_when_endpoints_are_peeled_in_different_passes(
    spark, monkeypatch
):
    materialized_columns = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or original_materialize(df),
    )
    edges = [("c", user, product) for user in "ab" for product in "pq"] + [
        ("c", "a", "fad"),
        ("c", "fan", "p"),
    ]
    edges += [("c", user, "fad") for user in ["fan", *"12345"]] + [
        ("c", "fan", product) for product in "12345"
    ]
    edges += [("c", user, "flop") for user in "b6789"]
    assert_same_rows(
        collect_sorted_rows(
            compute_k_core(edges_to_reviews(spark, edges), min_links=2)
        ),
        k_core_by_peeling(edges, 2),
    )
    assert (
        len(materialized_columns) == 3
        and sum("user_id" in columns for columns in materialized_columns) == 1
    )


def test_components_and_k_core_on_edge_case_reviews(spark, awkward_data):
    edges = collect_sorted_rows(links(load_clean_reviews(spark, awkward_data)))
    assert_same_rows(
        collect_sorted_rows(rating_graph_components(spark, awkward_data)),
        components_by_flood_fill(edges),
    )
    assert_same_rows(
        collect_sorted_rows(dense_rating_core(spark, awkward_data)),
        k_core_by_peeling(edges, 5),
    )


@pytest.mark.parametrize(
    ("k", "max_ordinary", "head_length"),
    [(1, 2, 2), (3, 15, 6), (10, 12, 12), (4, 5, 2)],
)
def test_co_reviewed_products_are_exact_with_high_degree_users(
    spark, k, max_ordinary, head_length
):
    rng = random.Random(k)
    edges = []
    for category in map(str, range(24)):
        review_probabilities = [
            rng.choice([0.1, 0.3, 0.7, 1.0]) for _ in range(rng.randrange(7))
        ]
        review_probabilities += [0.04] * rng.choice([0, 10, 80])
        for user, probability in [*enumerate(review_probabilities), ("unknown", 0.9)]:
            edges += [
                (category, str(user), str(product))
                for product in range(70)
                if rng.random() < probability
            ]
    neighbors_df = co_reviewed_products(
        edges_to_reviews(spark, edges + edges[:50]), k, max_ordinary, head_length
    )
    assert_same_rows(
        collect_sorted_rows(neighbors_df), brute_force_top_k_neighbors(edges, k)
    )


def test_pair_count_scales_linearly_with_edges_for_high_degree_users(
    spark, monkeypatch
):
    pair_dfs = []
    original_pairs = co_reviews._pairs
    rng = random.Random(4)
    pair_counts = []
    monkeypatch.setattr(
        co_reviews,
        "_pairs",
        lambda df: pair_dfs.append(original_pairs(df)) or pair_dfs[-1],
    )
    for n_products in (2_000, 4_000):
        products = list(map(str, range(n_products)))
        edges = [
            ("c", str(user), product)
            for user in range(30)
            for product in rng.sample(products, n_products // 10)
        ]
        pair_dfs.clear()
        co_reviewed_products(
            edges_to_reviews(spark, edges),
            k=3,
            max_ordinary_products=100,
            head_length=10,
        )
        pair_counts.append(sum(pairs_df.count() for pairs_df in pair_dfs))
    assert pair_counts[1] < 2.5 * pair_counts[0]


@pytest.mark.parametrize("counted_pairs", [1_000_000, 4_000], ids=["whole", "sliced"])
def test_only_top_k_candidate_pairs_are_shuffled(spark, monkeypatch, counted_pairs):
    monkeypatch.setattr(co_reviews, "_COUNTED_PAIRS", counted_pairs, raising=False)
    rng = random.Random(5)
    products = list(map(str, range(500)))
    edges = [
        ("c", str(user), product)
        for user in range(150)
        for product in ["hit", *rng.sample(products, 50)]
    ]
    edges += [
        ("c", "prolific", product) for product in ["hit", *rng.sample(products, 100)]
    ]
    with recorded_stages(spark) as stages:
        neighbors = collect_sorted_rows(
            co_reviewed_products(
                edges_to_reviews(spark, edges), k=3, max_ordinary_products=60
            )
        )
    assert_same_rows(neighbors, brute_force_top_k_neighbors(edges, 3))
    assert max(stage.shuffled_rows for stage in stages) < 2 * len(edges)
