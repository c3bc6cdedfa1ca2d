"""Exact top-k dot product search with block-level pruning.

The items of a category are sorted and split into *blocks* of bounded size. A *probe* is a (query, block) pair;
a task scores a bounded batch of probes against their block with one matrix multiplication.

1. Every query probes its *home* block, the one most likely to contain its top items. The k-th best score there
   is the threshold (``floor``) that any other item has to reach.
2. A block's maximum norm and bounding box give an upper bound on its scores, so the query probes only the blocks
   whose bound reaches the threshold. The rest provably contain nothing better, so results equal a brute-force
   search. The same test first prunes long spans of blocks, so most blocks are never checked individually.

Sorting by norm follows LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.vectors import norm
from starsift.kernels import ROUNDING_TOLERANCE, top_k_in_block
from starsift.operators.joins import broadcast_if_small, join_lookup
from starsift.operators.ordering import add_row_numbers, top_per_group
from starsift.sources.scratch import materialize, materialize_with_metrics

# Cosine similarities are compared at this precision, so floating-point error cannot reorder parallel vectors.
COSINE_DECIMALS = 9

_QUERY_KEY = ["category", "query_id"]
_BLOCK_KEY = ["category", "block"]

# ``demerit`` is the sort key: the negated comparison score, so an ascending sort puts the best match first.
_SCORED_SCHEMA = (
    "category string, query_id string, home bigint, vector array<double>, length double, floor double, "
    "matches array<struct<demerit double, item_id string, score double{label}>>"
)


@dataclass(frozen=True)
class TilingConfig:
    """Per-task block and batch sizes, and the fan-out of the block hierarchy. These do not affect results."""

    block_items: int = 5_000
    batch_probes: int = 10_000
    fan_out: int = 64


# With unit vectors, a task scores only the few small cells of a block that are near a query. The memory saved
# allows 5x larger blocks, so a query's neighbours span far fewer blocks and it is shuffled to fewer of them.
COSINE_TILING = TilingConfig(block_items=25_000, batch_probes=25_000)


def top_k_by_dot_product(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return one row per query, with its category's top ``k`` items as ``matches`` of ``item_id`` and ``score``.

    ``queries`` has ``category, query_id, vector`` and ``items`` has ``category, item_id, vector``. Ties go to
    the smaller id. Pairs listed in ``excluded``, as ``category, query_id, item_id``, are skipped. If the
    items have a ``label`` column, it is included in the matches, which avoids joining them back to the items.
    """
    index = _build_norm_index(items, k, tiling)
    exclusions = None
    if excluded is not None:
        with_block = join_lookup(
            excluded,
            index.blocks.select(*_BLOCK_KEY, "item_id"),
            ["category", "item_id"],
        )
        exclusions = materialize(
            with_block.groupBy("query_id", *_BLOCK_KEY).agg(
                F.collect_set("item_id").alias("skip")
            )
        )
    return index.run(queries.selectExpr("*", "0L AS block"), exclusions)


def dot_product_matcher(
    items: DataFrame, k: int, tiling: TilingConfig = TilingConfig()
) -> Callable[[DataFrame], DataFrame]:
    """Index the items once and return a function that runs ``top_k_by_dot_product`` on a DataFrame of queries."""
    index = _build_norm_index(items, k, tiling)
    return lambda queries: index.run(queries.selectExpr("*", "0L AS block"), None)


def nearest_by_cosine(
    items: DataFrame, k: int, tiling: TilingConfig = COSINE_TILING
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by cosine, like ``top_k_by_dot_product``. Zero vectors are excluded."""
    nonzero_items = items.withColumn("length", norm("vector")).filter("length > 0")
    # Zipping with the repeated norm computes it once per vector instead of once per coordinate.
    normalize_sql = "zip_with(vector, array_repeat(length, size(vector)), (x, length) -> x / length) AS vector"
    unit_vectors = materialize(
        nonzero_items.selectExpr("category", "item_id", normalize_sql)
    )
    index = _BlockIndex.over(
        unit_vectors, _gray_code_sql, k + 1, COSINE_DECIMALS, tiling
    )
    nearest = index.run(index.blocks.withColumnRenamed("item_id", "query_id"), None)
    return nearest.withColumn(
        "matches", F.expr(f"slice(filter(matches, m -> m.item_id != query_id), 1, {k})")
    )


@dataclass(frozen=True)
class _BlockIndex:
    """Search index over ``width``-dimensional item vectors, with up to ``max_blocks`` blocks per category."""

    blocks: DataFrame
    width: int
    max_blocks: int
    k: int
    decimals: int | None
    tiling: TilingConfig

    @classmethod
    def over(
        cls,
        items: DataFrame,
        sort_key_sql: Callable[[int], str],
        k: int,
        decimals: int | None,
        tiling: TilingConfig,
    ) -> _BlockIndex:
        """Build an index by sorting each category's items by ``sort_key_sql(width)`` and splitting them into blocks."""
        sizes = items.groupBy("category").agg(
            F.count("*").alias("n_items"), F.expr("max(size(vector)) AS width")
        )
        largest = sizes.orderBy(F.desc("n_items")).first()
        if largest is None or largest.n_items <= tiling.block_items:
            return cls(items.selectExpr("*", "0L AS block"), 0, 1, k, decimals, tiling)
        with_sort_key = items.selectExpr("*", f"{sort_key_sql(largest.width)} AS place")
        numbered = add_row_numbers(
            with_sort_key, ["place", "item_id"], ahead=["category"]
        )
        blocks = numbered.selectExpr(
            *items.columns, f"ahead DIV {tiling.block_items} AS block"
        )
        max_blocks = math.ceil(largest.n_items / tiling.block_items)
        return cls(materialize(blocks), largest.width, max_blocks, k, decimals, tiling)

    def run(self, queries: DataFrame, exclusions: DataFrame | None) -> DataFrame:
        """Return each query's matches, with ``block`` as its home. ``exclusions`` lists items per query and block."""
        home_results = self._score(
            queries.selectExpr("*", "double('-inf') AS floor"), exclusions
        )
        if self.max_blocks == 1:
            return home_results.select(*_QUERY_KEY, "matches")
        home_results = materialize(home_results)
        probes, (n_probes,) = materialize_with_metrics(
            self._further_probes(home_results, exclusions), F.count("*")
        )
        if not n_probes:
            return home_results.select(*_QUERY_KEY, "matches")

        candidates = self._score(probes, exclusions).selectExpr(
            *_QUERY_KEY, "inline(matches)"
        )
        top_candidates = (
            top_per_group(candidates, _QUERY_KEY, ["demerit", "item_id"], self.k)
            .groupBy(_QUERY_KEY)
            .agg(
                F.collect_list(F.struct(*candidates.columns[len(_QUERY_KEY) :])).alias(
                    "rivals"
                )
            )
        )
        merge_sql = f"nvl2(rivals, slice(sort_array(matches || rivals), 1, {self.k}), matches) AS matches"
        return home_results.join(
            materialize(top_candidates), _QUERY_KEY, "left"
        ).selectExpr(*_QUERY_KEY, merge_sql)

    def _score(self, probes: DataFrame, exclusions: DataFrame | None) -> DataFrame:
        """Score each probe against its block, replicating the block once per batch of probes."""
        batch_counts = probes.groupBy(_BLOCK_KEY).agg(
            F.expr(f"ceil(count(*) / {self.tiling.batch_probes}) AS n_batches")
        )
        batch_counts = broadcast_if_small(batch_counts)
        if exclusions is None:
            probes = probes.selectExpr("*", "CAST(NULL AS array<string>) AS skip")
        else:
            probes = probes.join(exclusions, [*_QUERY_KEY, "block"], "left")
        batched_probes = probes.join(batch_counts, _BLOCK_KEY).selectExpr(
            *_BLOCK_KEY,
            "pmod(xxhash64(query_id), n_batches) AS batch",
            "query_id",
            "vector",
            "floor",
            "skip",
        )
        label_dtypes = {
            name: dtype for name, dtype in self.blocks.dtypes if name == "label"
        }
        replicas = self.blocks.join(batch_counts, _BLOCK_KEY).selectExpr(
            "category AS item_category",
            "block AS item_block",
            "explode(sequence(0L, n_batches - 1)) AS item_batch",
            "item_id",
            "vector AS item_vector",
            *label_dtypes,
        )
        schema = _SCORED_SCHEMA.format(
            label="".join(f", {name} {dtype}" for name, dtype in label_dtypes.items())
        )
        k, decimals = self.k, self.decimals
        tiles = batched_probes.groupBy(batched_probes.columns[:3]).cogroup(
            replicas.groupBy(replicas.columns[:3])
        )
        return tiles.applyInArrow(
            lambda batch, block: top_k_in_block(batch, block, k, decimals), schema
        )

    def _further_probes(
        self, home_results: DataFrame, exclusions: DataFrame | None
    ) -> DataFrame:
        """Return probes for the non-home blocks that may contain a query's top items, pruning level by level.

        When many items tie, only the first ``wanted`` ids among them can be returned. This bounds the work for
        zero-vector queries, for which everything ties, and for long runs of identical items.
        """
        limit_sql = str(self.k)
        if exclusions is not None:
            skip_counts = exclusions.groupBy(_QUERY_KEY).agg(
                F.expr("sum(size(skip)) AS n_skipped")
            )
            home_results = home_results.join(skip_counts, _QUERY_KEY, "left")
            limit_sql = f"{self.k} + coalesce(n_skipped, 0)"
        unit_exprs = (
            f"coalesce(try_divide(get(vector, {i}), length), 0) AS unit_{i}"
            for i in range(self.width)
        )
        routed = home_results.selectExpr(
            "*", f"{limit_sql} AS wanted", *unit_exprs, "0L AS parent"
        )
        is_candidate = f"""
            copies_ahead < wanted AND CASE
                WHEN length = 0 THEN id_rank <= wanted
                WHEN length * radius * (1 + {ROUNDING_TOLERANCE}) < floor THEN false
                ELSE length * radius * ({_cosine_upper_bound_sql(self.width)} + {ROUNDING_TOLERANCE}) >= floor END"""

        spans = [1]
        while spans[0] * self.tiling.fan_out < self.max_blocks:
            spans.insert(0, spans[0] * self.tiling.fan_out)
        for span in spans:
            candidates = routed.join(
                broadcast_if_small(self._summaries(span)), ["category", "parent"]
            ).filter(is_candidate)
            routed = candidates.withColumn("parent", F.col("block")).select(
                routed.columns
            )
        return routed.filter("parent != home").selectExpr(
            "category", "parent AS block", "query_id", "vector", "floor"
        )

    def _summaries(self, span: int) -> DataFrame:
        """Compute pruning statistics per ``span`` blocks: maximum norm, bounding box scaled by it, and tie-break order."""
        min_sql, max_sql = (
            ", ".join(f"double({agg}(vector[{i}]))" for i in range(self.width))
            for agg in ("min", "max")
        )
        boxes = self.blocks.groupBy(
            "category", F.expr(f"block DIV {span} AS block")
        ).agg(
            F.expr(f"max({_norm_sql(self.width)}) AS radius"),
            F.expr(f"array({min_sql}) AS low"),
            F.expr(f"array({max_sql}) AS high"),
            F.min("item_id").alias("first_id"),
            F.count("*").alias("n_items"),
        )
        running_count = F.sum("n_items").over(
            Window.partitionBy("category", "low", "high").orderBy("first_id")
        )
        return boxes.select(
            *_BLOCK_KEY,
            F.expr(f"block DIV {self.tiling.fan_out} AS parent"),
            "radius",
            F.row_number()
            .over(Window.partitionBy("category").orderBy("first_id"))
            .alias("id_rank"),
            F.when(F.expr("low = high"), running_count - F.col("n_items"))
            .otherwise(0)
            .alias("copies_ahead"),
            *(
                F.expr(
                    f"coalesce(try_divide(high[{i}] {sign} low[{i}], 2 * radius), 0) AS {name}_{i}"
                )
                for i in range(self.width)
                for name, sign in (("centre", "+"), ("reach", "-"))
            ),
        )


def _build_norm_index(items: DataFrame, k: int, tiling: TilingConfig) -> _BlockIndex:
    return _BlockIndex.over(
        items, lambda width: f"-{_norm_sql(width)}", k, None, tiling
    )


def _norm_sql(width: int) -> str:
    """Return SQL for the L2 norm of ``vector``, unrolled because Spark has no codegen for higher-order functions."""
    return f"sqrt({' + '.join(f'double(vector[{i}]) * vector[{i}]' for i in range(width))})"


def _gray_code_sql(width: int) -> str:
    """Return SQL for a unit vector's position on a Gray-code space-filling curve, which keeps blocks compact.

    Each coordinate is quantized into one of four cells, which gives a coarse and a fine bit. A 64-bit code fits
    the first 31 coordinates.
    """
    cells = f"transform(slice(vector, 1, 31), x -> greatest(least(floor(x * {2 * width**0.5}D), 3), 0))"
    coarse_code = (
        f"aggregate({cells}, 0L, (code, cell) -> 2 * code + (code + cell DIV 2) % 2)"
    )
    return f"aggregate({cells}, {coarse_code}, (code, cell) -> 2 * code + (code + cell) % 2)"


def _cosine_upper_bound_sql(width: int) -> str:
    """Return SQL for an upper bound on a query's dot product with any item in a block, in units of ``length * radius``.

    In those units the query has norm 1 and every item has norm at most 1, so an item at distance d from the query
    scores at most 1 - d**2 / 2, and d is at least the distance to the block's bounding box.
    """
    axis_distances = (
        f"greatest(abs(unit_{i} - centre_{i}) - reach_{i}, 0)" for i in range(width)
    )
    return (
        f"1 - ({' + '.join(f'pow({distance}, 2)' for distance in axis_distances)}) / 2"
    )
