"""Connected components of a graph with 64-bit integer node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import join_lookup
from starsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``a, b`` to the ``root`` node of its component, ignoring self-loops.

    Each round contracts every node into the lowest-hash node among itself and its neighbors, then drops the resulting
    self-loops. Hashes are randomly ordered along any path, so the graph shrinks geometrically regardless of topology.
    """
    edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    edges, (n_edges,) = materialize_with_metrics(edges, F.count("*"))
    if not n_edges:
        return edges.toDF("node", "root").limit(0)

    candidates = edges.selectExpr(
        "stack(2, a, b) AS node", "IF(xxhash64(a) < xxhash64(b), a, b) AS lesser"
    )
    merge_targets = materialize(
        candidates.groupBy("node").agg(
            F.expr("min_by(lesser, xxhash64(lesser)) AS merged")
        )
    )
    contracted = edges
    for endpoint in ("a", "b"):
        contracted = join_lookup(
            contracted, merge_targets.toDF(endpoint, f"merged_{endpoint}"), [endpoint]
        )
    roots = connected_components(
        contracted.selectExpr("merged_a AS a", "merged_b AS b")
    )
    release_materialized(edges)
    with_roots = join_lookup(
        merge_targets, roots.toDF("merged", "root"), ["merged"], "left"
    )
    return with_roots.selectExpr("node", "coalesce(root, merged) AS root")
