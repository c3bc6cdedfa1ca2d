"""Approximate nearest neighbour search by cosine similarity, using a kd-tree over Gaussian random projections.

Gaussian projections are 2-stable: the squared projected distance is the true squared distance times a chi-square
variable. Candidates are therefore verified in order of projected distance, and the search terminates early once a
closer neighbour is unlikely to remain (Sun, Wang, Qin, Zhang and Lin, 2014).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.kernels import as_vectors
from starsift.llm.batches import (
    to_struct_array,
    map_column_slices,
    lengths_to_segment_ids,
    concat_ranges,
    with_struct_fields,
)
from starsift.llm.kd_tree import KdTree, box_distances, fit_splits
from starsift.llm.tables import bounded_sample
from starsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

N_PROJECTIONS = 8
CONFIDENCE = 0.98
SHARD_ROWS = 16_384
SAMPLE_ROWS = 131_072
QUERY_BLOCK_ROWS = 4_096

_MIN_SAMPLE_PER_CELL = 16
_ROUNDING_TOLERANCE = 1e-9
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


class VectorIndex(NamedTuple):
    """Indexed vectors with their ``cell`` and ``shard``, plus each cell's id, shard count and bounding box."""

    projection: np.ndarray
    rows: DataFrame
    cells: np.ndarray
    n_shards: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_index(
    vectors: DataFrame,
    n_projections: int = N_PROJECTIONS,
    shard_rows: int = SHARD_ROWS,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Build an index from the ``vec_id`` and ``embedding`` columns. Other columns are ignored.

    The upper levels of the kd-tree are fitted on at most ``sample_rows`` rows and partition all rows into cells.
    Oversized cells, such as those full of duplicates, are split into shards of about ``shard_rows`` rows.

    Rows are dropped if the id is null, or if the vector is null, all zeros or contains a null or non-finite value.
    Shorter vectors are zero-padded.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    n_rows, n_dims = valid_vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    projection = np.random.default_rng(seed).standard_normal(
        (n_dims or 1, n_projections)
    )

    sampled = valid_vectors.join(
        F.broadcast(bounded_sample(valid_vectors.select("vec_id"), sample_rows)),
        "vec_id",
        "semi",
    )
    sample = (
        sampled.select(_map_projections(projection, as_vectors, "array<double>"))
        .limit(sample_rows)
        .toArrow()
    )
    splits = fit_splits(
        _to_padded_matrix(sample[0], n_projections),
        min(n_rows / shard_rows, len(sample) / _MIN_SAMPLE_PER_CELL),
    )

    def assign_cells(points: np.ndarray) -> pa.Array:
        return to_struct_array(cell=splits.leaves(points), point=as_vectors(points))

    assigned = materialize(
        with_struct_fields(
            valid_vectors,
            _map_projections(
                projection, assign_cells, "cell bigint, point array<double>"
            ),
        )
    )
    low, high = (
        F.array(*(agg_func(F.col("point")[i]) for i in range(n_projections)))
        for agg_func in (F.min, F.max)
    )
    n_shards = F.greatest(F.round(F.count("*") / shard_rows), F.lit(1)).cast("bigint")
    cell_stats = (
        assigned.groupBy("cell").agg(n_shards, low, high).toArrow().sort_by("cell")
    )
    cell_ids = cell_stats[0].to_numpy()
    n_shards = cell_stats[1].to_numpy()
    rows = _join_cell_values(assigned, cell_ids, n_shards=n_shards)
    rows = rows.selectExpr(
        "cell",
        "pmod(xxhash64(vec_id, embedding), n_shards) AS shard",
        "vec_id",
        "embedding",
    )
    return VectorIndex(
        projection,
        rows,
        cell_ids,
        n_shards,
        *(_to_padded_matrix(cell_stats[i], n_projections) for i in (2, 3)),
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by cosine similarity as ``query_id, rank, vec_id, score``.

    Queries have ``vec_id`` and ``embedding`` columns, are validated as in ``build_index``, and never match their
    own id. Scores are exact double-precision cosine similarities, ties are broken by the smaller id, and duplicate
    ids keep only their best score. Each true neighbour is found with probability at least ``confidence``.

    The first pass searches each query's nearest cell. Its results set the search radius for a second pass over the
    other cells that cannot be pruned. Queries are sent to each shard in blocks of about ``block_rows``, so task
    size does not grow with either table.
    """
    projection = index.projection
    cell_ids = index.cells
    low = index.low
    high = index.high
    chi2_threshold = chi_square_quantile(confidence, projection.shape[1])

    def find_nearest_cell(points: np.ndarray) -> pa.Array:
        return pa.array(
            [cell_ids[np.argsort(box_distances(low, high, p))[:1]] for p in points],
            pa.list_(pa.int64()),
        )

    def find_cells_in_radius(rows: pa.StructArray) -> pa.Array:
        embeddings, min_scores = rows.flatten()
        search_regions = zip(
            _project(_to_padded_matrix(embeddings, len(projection)), projection),
            _squared_search_radius(min_scores.to_numpy(), chi2_threshold),
        )
        return pa.array(
            [
                cell_ids[box_distances(low, high, p) <= radius]
                for p, radius in search_regions
            ],
            pa.list_(pa.int64()),
        )

    queries = (
        _filter_valid_vectors(queries)
        .selectExpr("vec_id AS query_id", "embedding", "double('-inf') AS floor")
        .distinct()
    )
    first_pass_queries = materialize(
        queries.withColumn(
            "cells", _map_projections(projection, find_nearest_cell, "array<bigint>")
        )
    )
    first_pass_matches = materialize(
        _rank_matches(
            _search_cells(index, first_pass_queries, k, chi2_threshold, block_rows), k
        )
    )

    kth_scores = first_pass_matches.filter(F.col("rank") == k).select(
        "query_id", "score"
    )
    second_pass_queries = first_pass_queries.join(
        kth_scores, "query_id", "left"
    ).withColumn("floor", F.coalesce("score", "floor"))
    candidate_cells = map_column_slices(
        F.struct("embedding", "floor"), find_cells_in_radius, "array<bigint>"
    )
    second_pass_queries, (n_probes,) = materialize_with_metrics(
        second_pass_queries.withColumn(
            "cells", F.array_except(candidate_cells, "cells")
        ),
        F.sum(F.size("cells")),
    )
    release_materialized(first_pass_queries)
    if not n_probes:
        return first_pass_matches
    return _rank_matches(
        first_pass_matches.drop("rank").union(
            _search_cells(index, second_pass_queries, k, chi2_threshold, block_rows)
        ),
        k,
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF), found by bisection on the series expansion of the CDF."""
    if not 0 < probability < 1:
        raise ValueError(f"the probability must be between 0 and 1, not {probability}")
    low, high = 0.0, 200.0 + 4 * degrees_of_freedom
    powers = degrees_of_freedom / 2 + np.arange(int(2 * high))
    log_factorials = np.array([math.lgamma(power + 1) for power in powers])
    for _ in range(60):
        mid = (low + high) / 2
        cdf = np.exp(powers * math.log(mid / 2) - mid / 2 - log_factorials).sum()
        low, high = (mid, high) if cdf < probability else (low, mid)
    return high


class Shard:
    """In-memory index of one shard: its vectors and the lower levels of the kd-tree over their projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: np.ndarray
    ) -> None:
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.vectors = _rescale_rows(vectors[id_order])
        self.projection = projection
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.tree = KdTree(_project(self.vectors, projection))
        self.n_verified = 0

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        min_score: float,
        k: int,
        chi2_threshold: float,
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the top ``k`` rows scoring at least ``min_score``, subject to early termination."""
        (query,) = _rescale_rows(query[None])
        query_norm = np.linalg.norm(query)
        ids = self.ids[:0]
        scores = np.empty(0)
        for rows, frontier_distance in self.tree.nearest_first(
            _project(query[None], self.projection)[0]
        ):
            self.n_verified += len(rows)
            # Unlike a matrix product, einsum rounds identical vectors the same way at any row position, so they tie.
            cosines = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query) / (
                self.lengths[rows] * query_norm
            )
            if (
                is_candidate := (cosines >= min_score) & (self.ids[rows] != query_id)
            ).any():
                ids = np.concatenate([ids, self.ids[rows[is_candidate]]])
                scores = np.concatenate([scores, cosines[is_candidate]])
                order = np.lexsort((ids, -scores))
                top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(top_k) == k else min_score
            if frontier_distance > _squared_search_radius(min_score, chi2_threshold):
                break
        return ids, scores


def _squared_search_radius(
    min_score: np.ndarray | float, chi2_threshold: float
) -> np.ndarray | float:
    """Return the squared projected distance beyond which a cosine similarity above ``min_score`` is unlikely."""
    return chi2_threshold * (2 - 2 * min_score + _ROUNDING_TOLERANCE)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return rows.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, min_width: int) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded float64 matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[
        lengths_to_segment_ids(lengths), concat_ranges(np.zeros_like(lengths), lengths)
    ] = pc.list_flatten(lists).to_numpy()
    return matrix


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to prevent overflow when squaring. Cosine similarity is unaffected."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _project(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    vectors = _rescale_rows(vectors)
    return (
        vectors[:, : len(projection)]
        @ projection
        / np.linalg.norm(vectors, axis=1, keepdims=True)
    )


def _map_projections(
    projection: np.ndarray, func: Callable[[np.ndarray], pa.Array], result_type: str
) -> Column:
    """Project the ``embedding`` column and apply ``func`` to each batch of projected points."""

    def project_and_apply(embeddings: pa.Array) -> pa.Array:
        return func(
            _project(_to_padded_matrix(embeddings, len(projection)), projection)
        )

    return map_column_slices("embedding", project_and_apply, result_type)


def _join_cell_values(
    df: DataFrame, cell_ids: np.ndarray, **values: np.ndarray
) -> DataFrame:
    """Join per-cell values on ``cell``. There are far fewer cells than sampled rows, so the lookup is broadcast."""
    return df.join(
        F.broadcast(
            df.sparkSession.createDataFrame(pa.table({"cell": cell_ids, **values}))
        ),
        "cell",
    )


def _search_cells(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    chi2_threshold: float,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches from every shard of its ``cells``."""
    query_cells = queries.select(
        "query_id", "embedding", "floor", F.explode("cells").alias("cell")
    )
    blocks_per_cell = (
        query_cells.groupBy("cell").agg(F.ceil(F.count("*") / block_rows)).toArrow()
    )
    cell_ids = blocks_per_cell[0].to_numpy()
    n_blocks = blocks_per_cell[1].to_numpy()
    n_shards = index.n_shards[np.searchsorted(index.cells, cell_ids)]
    probes = _join_cell_values(
        query_cells, cell_ids, n_blocks=n_blocks, n_shards=n_shards
    ).selectExpr(
        "*",
        "explode(sequence(0L, n_shards - 1)) AS shard",
        "pmod(xxhash64(query_id, embedding), n_blocks) AS block",
    )
    rows = _join_cell_values(index.rows, cell_ids, n_blocks=n_blocks)
    rows = rows.selectExpr("*", "explode(sequence(0L, n_blocks - 1)) AS block")
    projection = index.projection

    def search_shard(query_block: pa.Table, shard_table: pa.Table) -> pa.Table:
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(query_block) and len(shard_table):
            vectors = _to_padded_matrix(query_block["embedding"], len(projection))
            shard = Shard(
                shard_table["vec_id"].to_numpy(),
                _to_padded_matrix(shard_table["embedding"], vectors.shape[1]),
                projection,
            )
            for query_id, vector, min_score in zip(
                query_block["query_id"].to_numpy(),
                vectors,
                query_block["floor"].to_numpy(),
            ):
                ids, scores = shard.search(
                    query_id, vector, min_score, k, chi2_threshold
                )
                matches.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*matches)],
            ["query_id", "vec_id", "score"],
        )

    group_keys = ["cell", "shard", "block"]
    return (
        probes.groupBy(group_keys)
        .cogroup(rows.groupBy(group_keys))
        .applyInArrow(search_shard, _MATCH_SCHEMA)
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    best_scores = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
