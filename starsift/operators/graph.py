"""Connected components and k-core of the bipartite user-product graph, which show where a factor model is reliable."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.kernels import label_components, peel_low_degree_nodes
from starsift.operators.joins import join_lookup
from starsift.operators.selection import to_entity_rows, explode_by_side, select_side
from starsift.schema import ENTITY_KEY, PRODUCT, SIDES, USER
from starsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    scratch_scope,
)

CORE_MIN_DEGREE = 5

# Maximum number of edges that one task holds in memory.
MAX_EDGES_PER_TASK = 500_000

_NODE_KEY = ["category", "node"]


def links(reviews: DataFrame) -> DataFrame:
    """Return the distinct user-product edges."""
    return reviews.select("category", "user_id", "product_id").distinct()


def connected_components(
    reviews: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of every user and product, identified by its smallest product id, and its size.

    Each user is first contracted into one of their products, which leaves a product-only graph.
    """
    hubs, roots = _contract_users(reviews, task_edges)
    products = reviews.select(PRODUCT.key).distinct()
    nodes = to_entity_rows(hubs, USER, "hub AS node").union(
        to_entity_rows(products, PRODUCT, "product_id AS node")
    )
    members = materialize(
        nodes.join(roots, _NODE_KEY, "left").selectExpr(
            *ENTITY_KEY, "coalesce(root, node) AS root"
        )
    )
    components = members.groupBy("category", "root").agg(
        F.expr(f"min(entity_id) FILTER (WHERE side = '{PRODUCT.name}') AS component"),
        F.expr(f"count_if(side = '{USER.name}') AS n_users"),
        F.expr(f"count_if(side = '{PRODUCT.name}') AS n_products"),
    )
    return join_lookup(members, components, ["category", "root"]).drop("root")


def compute_k_core(
    reviews: DataFrame,
    min_links: int = CORE_MIN_DEGREE,
    task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return the users and products of the k-core, the largest subgraph with minimum degree ``min_links``.

    Edges are materialized and counted once. Each iteration removes the nodes below the minimum degree and lowers
    their neighbours' degrees, until none are below it. Cascading removals would take one iteration per step, so
    tasks follow each cascade to its end within an iteration.
    """
    edges = materialize(links(reviews))
    edge_counts = (
        explode_by_side(edges).groupBy(ENTITY_KEY).agg(F.count("*").alias("degree"))
    )
    initial_degrees, (n_below_min, n_low_degree_edges) = _degrees(
        edge_counts, min_links
    )
    degrees = initial_degrees
    while n_below_min:
        with scratch_scope() as scope:
            batches = _batch_by_component(
                _get_low_degree_edges(edges, degrees, min_links),
                n_low_degree_edges,
                task_edges,
            )
            removed = materialize(_find_nodes_to_prune(batches, degrees, min_links))
            new_degrees, (n_below_min, n_low_degree_edges) = _degrees(
                _degrees_after_removal(removed, degrees, edges), min_links
            )
            if degrees is not initial_degrees:
                release_materialized(degrees)
            degrees = scope.keep(new_degrees)
    return degrees.toDF(*ENTITY_KEY, "core_links").join(
        initial_degrees.toDF(*ENTITY_KEY, "all_links"), ENTITY_KEY
    )


def _contract_users(reviews: DataFrame, task_edges: int) -> tuple[DataFrame, DataFrame]:
    """Contract each user into a ``hub`` product; return the hubs and the component roots of the product graph."""
    hubs = materialize(
        reviews.groupBy("user_id", "category").agg(F.min("product_id").alias("hub"))
    )
    product_edges = join_lookup(reviews, hubs, USER.key).selectExpr(
        "category", "product_id AS a", "hub AS b"
    )
    return hubs, _find_component_roots(_normalize_edges(product_edges), task_edges)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return undirected edges ``a, b`` without self-loops or duplicates."""
    return (
        edges.filter("a != b")
        .selectExpr("category", "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_component_roots(
    edges: DataFrame, task_edges: int, depth: int = 0
) -> DataFrame:
    """Map each node that has an edge to one ``root`` node of its component, by randomised contraction.

    Every node merges into the node with the smallest hash among itself and its neighbours. That removes a constant
    fraction of the nodes for any graph shape (Bögeholz, Brand and Todor, 2020), so even long chains take
    logarithmically many steps. Once at most ``task_edges`` edges remain, they are processed in memory.
    """
    edges, (n_edges,) = materialize_with_metrics(edges, F.count("*"))
    if n_edges <= task_edges:
        return edges.groupBy("category").applyInArrow(
            label_components, "category string, node string, root string"
        )

    min_hash_endpoint = (
        f"IF(xxhash64({depth}, a) < xxhash64({depth}, b), a, b) AS lesser"
    )
    merge_candidates = edges.selectExpr(
        "category", "stack(2, a, b) AS node", min_hash_endpoint
    )
    merge_target = F.expr(f"min_by(lesser, xxhash64({depth}, lesser)) AS merged")
    merges = materialize(merge_candidates.groupBy("node", "category").agg(merge_target))
    contracted = edges
    for endpoint in ("a", "b"):
        contracted = join_lookup(
            contracted,
            merges.withColumnRenamed("node", endpoint),
            ["category", endpoint],
        )
        contracted = contracted.withColumn(endpoint, F.col("merged")).drop("merged")
    roots = _find_component_roots(
        _normalize_edges(contracted), task_edges, depth + 1
    ).toDF("category", "merged", "root")
    release_materialized(edges)
    with_roots = merges.join(roots, ["category", "merged"], "left")
    return materialize(
        with_roots.selectExpr(*_NODE_KEY, "coalesce(root, merged) AS root")
    )


def _low_degree_predicate(min_links: int) -> str:
    """Return a SQL predicate for nodes whose degree is low enough to put them at risk of cascading removal."""
    return f"degree < {2 * min_links}"


def _degrees(degrees: DataFrame, min_links: int) -> tuple[DataFrame, tuple[int, int]]:
    """Materialize node degrees, and count the nodes below ``min_links`` and the edges of low-degree users."""
    return materialize_with_metrics(
        degrees,
        F.expr(f"count_if(degree < {min_links})"),
        F.expr(
            f"sum(IF(side = '{USER.name}' AND {_low_degree_predicate(min_links)}, degree, 0))"
        ),
    )


def _degrees_after_removal(
    removed: DataFrame, degrees: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the degrees of the nodes that still have an edge after dropping the ``removed`` nodes."""
    users, products = (
        to_entity_rows(
            join_lookup(edges, select_side(removed, other), other.key, "semi"), side
        )
        for side, other in ((USER, PRODUCT), (PRODUCT, USER))
    )
    decrements = (
        users.union(products).groupBy(ENTITY_KEY).agg(F.count("*").alias("lost"))
    )
    remaining = degrees.join(removed, ENTITY_KEY, "anti").join(
        decrements, ENTITY_KEY, "left"
    )
    return remaining.selectExpr(
        *ENTITY_KEY, "degree - coalesce(lost, 0) AS degree"
    ).filter("degree > 0")


def _get_low_degree_edges(
    edges: DataFrame, degrees: DataFrame, min_links: int
) -> DataFrame:
    """Return the edges between remaining low-degree nodes, with the current total degree of each endpoint."""
    low_degree_nodes = degrees.filter(_low_degree_predicate(min_links))
    for side in SIDES:
        edges = join_lookup(
            edges,
            select_side(low_degree_nodes, side, f"degree AS {side.name}_links"),
            side.key,
        )
    return edges


def _batch_by_component(edges: DataFrame, max_edges: int, task_edges: int) -> DataFrame:
    """Batch edges by connected component to keep cascades intact. Only components too large for a task are split."""
    n_batches = math.ceil(max_edges / task_edges)
    if n_batches <= 1:
        return edges.withColumn("batch", F.lit(0))
    edges = materialize(edges)
    _, roots = _contract_users(edges, task_edges)
    with_roots = edges.join(
        roots.withColumnRenamed("node", "product_id"), PRODUCT.key, "left"
    )
    component_edges = materialize(
        with_roots.withColumn("root", F.coalesce("root", "product_id"))
    )
    with_sizes = join_lookup(
        component_edges,
        component_edges.groupBy("category", "root").count(),
        ["category", "root"],
    )
    return with_sizes.withColumn(
        "batch",
        F.expr(
            f"pmod(xxhash64(IF(count <= {task_edges}, root, user_id)), {n_batches})"
        ),
    )


def _find_nodes_to_prune(
    batches: DataFrame, degrees: DataFrame, min_links: int
) -> DataFrame:
    """Return the nodes currently below ``min_links``, plus those removed by cascades within each batch."""
    peeled_nodes = batches.groupBy("category", "batch").applyInArrow(
        lambda batch: peel_low_degree_nodes(batch, min_links),
        "category string, side string, entity_id string",
    )
    return (
        degrees.filter(f"degree < {min_links}").select(ENTITY_KEY).union(peeled_nodes)
    )
