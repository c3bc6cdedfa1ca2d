"""Baseline predictor that models a rating as the category mean plus a user bias and a product bias.

Given the product biases, each user bias has a closed form. Substituting it leaves a linear system in the product
biases alone, solved by preconditioned conjugate gradients; each iteration passes messages from products to users
and back. Alternating least squares would converge slowly when a user and a product share most of their ratings.

Because these passes are repeated, they use numeric node ids instead of entity ids, and materialised adjacency
lists instead of one row per rating.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.chunks import collect_chunks
from starsift.operators.joins import broadcast_if_small, join_lookup
from starsift.operators.selection import to_entity_rows
from starsift.parallel import run_concurrently
from starsift.schema import PRODUCT, USER, Side
from starsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

DAMPING = 5.0
TOLERANCE = 0.0009


def fit_rating_biases(
    reviews: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit user and product biases that minimise the squared error with an L2 penalty of weight ``damping``.

    Each ``bias`` converges to within ``tolerance`` of its optimum given the other side's biases. A category with
    an infinite rating has no finite mean, and its biases are null.
    """
    means = broadcast_if_small(
        reviews.groupBy("category").agg(F.avg("rating").alias("category_mean"))
    )
    is_finite = "abs(category_mean) < double('inf')"
    pairs = reviews.groupBy(*USER.key, "product_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars")
    )
    centred_sum_sql = f"IF({is_finite}, stars - n * category_mean, 0) AS excess"
    cells = materialize(
        pairs.join(means, "category").selectExpr(
            *USER.key, "product_id", "n", centred_sum_sql
        )
    )

    spark = reviews.sparkSession
    users, products = run_concurrently(
        spark, (partial(_build_nodes, cells, side) for side in (USER, PRODUCT))
    )
    edges = cells
    for side, nodes in ((USER, users), (PRODUCT, products)):
        edges = join_lookup(
            edges, nodes.selectExpr(*side.key, f"node AS {side.name}"), side.key
        )
    edges = materialize(edges.select(USER.name, PRODUCT.name, "n"))
    user_adjacency, product_adjacency = run_concurrently(
        spark,
        (
            partial(_build_adjacency_lists, edges, *sides)
            for sides in ((USER, PRODUCT), (PRODUCT, USER))
        ),
    )
    release_materialized(cells, edges)

    product_biases = _solve_product_biases(
        users, products, user_adjacency, product_adjacency, damping, tolerance
    )
    user_totals = users.join(
        _aggregate_messages(product_adjacency, product_biases, "bias"), "node"
    )
    biases = to_entity_rows(
        products.join(product_biases, "node"), PRODUCT, "n_ratings", "bias"
    ).union(
        to_entity_rows(
            user_totals,
            USER,
            "n_ratings",
            f"(excess - received) / (n_ratings + {damping}D)",
        )
    )
    return biases.join(means, "category").selectExpr(
        "category",
        "side",
        "entity_id",
        "n_ratings",
        "category_mean",
        f"IF({is_finite}, bias, NULL) AS bias",
    )


def _build_nodes(cells: DataFrame, side: Side) -> DataFrame:
    """Aggregate rating totals per user or product, and assign each a numeric ``node`` id."""
    totals = cells.groupBy(side.key).agg(
        F.sum("n").alias("n_ratings"), F.sum("excess").alias("excess")
    )
    return materialize(totals.withColumn("node", F.monotonically_increasing_id()))


def _build_adjacency_lists(edges: DataFrame, side: Side, other: Side) -> DataFrame:
    """Build chunked adjacency lists for ``side``: parallel arrays of ``neighbour`` ids and rating counts ``n``."""
    chunks = collect_chunks(edges, [side.name], other.name)
    return materialize(
        chunks.selectExpr(
            f"{side.name} AS node", f"chunk.{other.name} AS neighbour", "chunk.n AS n"
        )
    )


def _aggregate_messages(
    adjacency: DataFrame, nodes: DataFrame, message_sql: str
) -> DataFrame:
    """Send each node's ``message_sql`` value to its neighbours and sum as ``received``, weighted by rating count."""
    senders = join_lookup(
        adjacency, nodes.selectExpr("node", f"{message_sql} AS amount"), ["node"]
    )
    messages = senders.selectExpr("amount", "inline(arrays_zip(neighbour, n))")
    return messages.groupBy(F.col("neighbour").alias("node")).agg(
        F.expr("sum(n * amount) AS received")
    )


def _solve_product_biases(
    users: DataFrame,
    products: DataFrame,
    user_adjacency: DataFrame,
    product_adjacency: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run conjugate gradients on a table with one row per product. Only a few scalars per iteration reach the driver."""
    # The preconditioned residual, which is also a bias's distance from its optimum given the user biases.
    scaled_residual = f"residual / (n_ratings + {damping}D)"
    convergence_metrics = (
        F.expr(f"sum(residual * {scaled_residual})"),
        F.expr(f"max(abs({scaled_residual}))"),
    )

    initial_state = products.join(
        _aggregate_messages(
            user_adjacency, users, f"excess / (n_ratings + {damping}D)"
        ),
        "node",
    )
    initial_state = initial_state.selectExpr(
        "node", "n_ratings", "excess - received AS residual"
    )
    checkpoint, (residual_norm_sq, max_residual) = materialize_with_metrics(
        initial_state, *convergence_metrics
    )
    state = checkpoint.selectExpr("*", "0D AS bias", f"{scaled_residual} AS direction")
    while max_residual is not None and max_residual > tolerance:
        user_totals = users.join(
            _aggregate_messages(product_adjacency, state, "direction"), "node"
        )
        matvec = _aggregate_messages(
            user_adjacency, user_totals, f"received / (n_ratings + {damping}D)"
        ).join(state, "node")
        matvec = matvec.selectExpr(
            *state.columns, f"(n_ratings + {damping}D) * direction - received AS effect"
        )
        previous_checkpoint = checkpoint
        checkpoint, (curvature,) = materialize_with_metrics(
            matvec, F.expr("sum(direction * effect)")
        )
        release_materialized(previous_checkpoint)

        step_size = residual_norm_sq / curvature
        state = checkpoint.withColumns(
            {
                "bias": F.expr(f"bias + {step_size}D * direction"),
                "residual": F.expr(f"residual - {step_size}D * effect"),
            }
        ).drop("effect")
        previous_norm_sq, (residual_norm_sq, max_residual) = (
            residual_norm_sq,
            state.agg(*convergence_metrics).first(),
        )
        state = state.withColumn(
            "direction",
            F.expr(
                f"{scaled_residual} + {residual_norm_sq / previous_norm_sq}D * direction"
            ),
        )
    return state.select("node", "bias")
