"""NumPy and Arrow kernels that run on executors, each on one bounded batch of rows.

They cover operations Spark has no built-in for: matrix products, small linear solves, in-memory graph algorithms,
aggregation of consecutive lines, and map-side deduplication before a shuffle. The module imports nothing from the
package and is pickled by value, so the library does not need to be installed on executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pruning bounds are relaxed by this fraction of the maximum possible score, so rounding error never drops a match.
ROUNDING_TOLERANCE = 1e-8

# Tuning parameters for ``top_k_in_block``. They affect performance only, not results.
_QUERIES_PER_TILE = 256
_INITIAL_SCAN_ITEMS = 256
_LOWER_BOUND_GROUPS = 64
_MAX_UNPARTITIONED_ITEMS = 5_000
_MAX_ITEMS_PER_CELL = 512
_QUERIES_PER_CELL_BATCH = 512

_RUN_KEY = ("uri", "split", "run", "page")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into a list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def top_k_in_block(
    queries: pa.Table, items: pa.Table, k: int, decimals: int | None
) -> pa.Table:
    """Return each query's top ``k`` items that score at least its ``floor`` and are not in its ``skip`` list.

    Items are ranked by dot product, rounded to ``decimals``, with ties broken by id. The returned ``floor`` is the
    k-th match's rounded score, or -inf if there are fewer matches. Matches include the item's ``label``, if present.
    """
    items = items.sort_by("item_id")
    item_ids = items["item_id"].combine_chunks()
    skip_lists = queries["skip"].combine_chunks()
    query_vectors = to_matrix(queries["vector"])
    item_vectors = (
        to_matrix(items["item_vector"])
        if items.num_rows
        else np.empty((0, query_vectors.shape[1]))
    )
    skip_query_idx = pc.list_parent_indices(skip_lists).to_numpy()
    skip_item_idx = pc.index_in(pc.list_flatten(skip_lists), item_ids).to_numpy()

    thresholds = queries["floor"].to_numpy()
    if (
        len(item_vectors) > _MAX_UNPARTITIONED_ITEMS
        and not len(skip_query_idx)
        and _are_unit_vectors(item_vectors)
        and _are_unit_vectors(query_vectors)
    ):
        query_idx, item_idx, scores = _top_k_by_cell(
            query_vectors, item_vectors, thresholds, k, decimals
        )
    else:
        query_idx, item_idx, scores = _top_k_by_norm(
            query_vectors,
            item_vectors,
            thresholds,
            k,
            decimals,
            skip_query_idx,
            skip_item_idx,
        )

    rounded_scores = _round_score(scores, decimals)
    is_kth = _index_within_run(query_idx) == k - 1
    thresholds = np.full(len(query_vectors), -np.inf)
    thresholds[query_idx[is_kth]] = rounded_scores[is_kth]
    fields = {
        "demerit": -rounded_scores,
        "item_id": item_ids.take(item_idx),
        "score": scores,
    }
    if "label" in items.column_names:
        fields["label"] = items["label"].combine_chunks().take(item_idx)
    matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.table(
        {
            "category": queries["category"],
            "query_id": queries["query_id"],
            "home": queries["block"],
            "vector": as_vectors(query_vectors),
            "length": np.linalg.norm(query_vectors, axis=1),
            "floor": thresholds,
            "matches": to_list_array(
                matches, np.bincount(query_idx, minlength=len(query_vectors))
            ),
        }
    )


def _round_score(score: np.ndarray, decimals: int | None) -> np.ndarray:
    return score if decimals is None else score.round(decimals)


def _are_unit_vectors(vectors: np.ndarray) -> bool:
    """Check that all vectors have unit norm, to a tolerance well below ``ROUNDING_TOLERANCE``."""
    return np.allclose(
        np.linalg.norm(vectors, axis=1), 1, rtol=0, atol=ROUNDING_TOLERANCE / 100
    )


def _top_k_by_cell(
    query_vectors: np.ndarray,
    item_vectors: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    decimals: int | None,
) -> tuple[np.ndarray, ...]:
    """Return query indices, item indices and scores of each query's top ``k`` items, in rank order, for unit vectors.

    Items are partitioned into k-d tree cells. Each query scans the cell with the nearest centroid first, then only
    cells whose bounding box is close enough to reach its current k-th best score: an item at distance d scores
    1 - d**2 / 2.
    """
    best_items = np.zeros((len(query_vectors), k), np.int64)
    best_scores = np.full((len(query_vectors), k), -np.inf)

    def get_min_scores(query_idx: np.ndarray) -> np.ndarray:
        return (
            np.maximum(
                thresholds[query_idx],
                _round_score(best_scores[query_idx, -1], decimals),
            )
            - ROUNDING_TOLERANCE
        )

    def scan_cell(cell: np.ndarray, query_idx: np.ndarray) -> None:
        for tile in np.array_split(
            query_idx, len(query_idx) // _QUERIES_PER_CELL_BATCH + 1
        ):
            scores = item_vectors[cell] @ query_vectors[tile].T
            min_scores = get_min_scores(tile)
            if np.isinf(min_scores).any():
                bounds = _lower_bounds(scores, np.full(len(tile), k))
                min_scores = np.maximum(
                    min_scores, _round_score(bounds, decimals) - ROUNDING_TOLERANCE
                )
            row, column = np.divmod(np.flatnonzero(scores >= min_scores), len(tile))
            updated_queries = np.unique(tile[column])
            candidate_queries = np.append(updated_queries.repeat(k), tile[column])
            candidate_items = np.append(best_items[updated_queries], cell[row])
            candidate_scores = np.append(
                best_scores[updated_queries], scores[row, column]
            )
            order = np.lexsort(
                (
                    candidate_items,
                    -_round_score(candidate_scores, decimals),
                    candidate_queries,
                )
            )
            top_k_idx = order[
                np.searchsorted(candidate_queries[order], updated_queries)[:, None]
                + np.arange(k)
            ]
            best_items[updated_queries], best_scores[updated_queries] = (
                candidate_items[top_k_idx],
                candidate_scores[top_k_idx],
            )

    cells = _split_into_cells(
        item_vectors, np.flatnonzero(_count_preceding_duplicates(item_vectors) < k)
    )
    centroids = np.array([item_vectors[cell].mean(axis=0) for cell in cells])
    tiles = np.array_split(
        query_vectors, len(query_vectors) // _QUERIES_PER_CELL_BATCH + 1
    )
    nearest_cell = np.concatenate(
        [
            (2 * tile @ centroids.T - (centroids**2).sum(axis=1)).argmax(axis=1)
            for tile in tiles
        ]
    )
    for cell_idx, cell in enumerate(cells):
        scan_cell(cell, np.flatnonzero(nearest_cell == cell_idx))
    for cell_idx, cell in enumerate(cells):
        box_offsets = query_vectors - query_vectors.clip(
            item_vectors[cell].min(axis=0), item_vectors[cell].max(axis=0)
        )
        upper_bounds = 1 - np.einsum("ij,ij->i", box_offsets, box_offsets) / 2
        other_queries = np.flatnonzero(nearest_cell != cell_idx)
        scan_cell(
            cell,
            other_queries[upper_bounds[other_queries] >= get_min_scores(other_queries)],
        )
    is_match = np.isfinite(best_scores)
    return np.flatnonzero(is_match) // k, best_items[is_match], best_scores[is_match]


def _split_into_cells(vectors: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Bisect ``indices`` at the median of the highest-variance axis until no cell exceeds ``_MAX_ITEMS_PER_CELL``."""
    if len(indices) <= _MAX_ITEMS_PER_CELL:
        return [indices]
    sorted_indices = indices[
        np.argsort(vectors[indices, vectors[indices].var(axis=0).argmax()])
    ]
    return [
        cell
        for half in np.array_split(sorted_indices, 2)
        for cell in _split_into_cells(vectors, half)
    ]


def _top_k_by_norm(
    query_vectors: np.ndarray,
    item_vectors: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    decimals: int | None,
    skip_query_idx: np.ndarray,
    skip_item_idx: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return query indices, item indices and scores of each query's top ``k`` non-skipped items, in rank order."""
    n_candidates = k + np.bincount(skip_query_idx, minlength=len(query_vectors))
    skip_keys = skip_query_idx * len(item_vectors) + skip_item_idx
    tile_results = []
    for query_idx, item_idx, scores in _generate_candidates(
        query_vectors, item_vectors, thresholds, n_candidates
    ):
        order = np.lexsort((-_round_score(scores, decimals), query_idx))
        order = order[
            ~np.isin(
                query_idx[order] * len(item_vectors) + item_idx[order],
                skip_keys[np.isin(skip_query_idx, query_idx)],
            )
        ]
        order = order[_index_within_run(query_idx[order]) < k]
        tile_results.append((query_idx[order], item_idx[order], scores[order]))
    columns = [np.concatenate(column) for column in zip(*tile_results)]
    query_order = np.argsort(columns[0], kind="stable")
    return tuple(column[query_order] for column in columns)


def _generate_candidates(
    query_vectors: np.ndarray,
    item_vectors: np.ndarray,
    thresholds: np.ndarray,
    n_candidates: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, item indices and scores for a small superset of each query's top ``n_candidates`` items.

    The largest-norm items are scored first, which gives the minimum norm any other item needs to qualify. Queries
    with similar minimum norms are then processed one tile at a time, against only the items that meet that minimum.
    """
    query_norms = np.linalg.norm(query_vectors, axis=1)
    item_norms = np.linalg.norm(item_vectors, axis=1)
    tolerance = ROUNDING_TOLERANCE * query_norms * item_norms.max(initial=0)
    duplicate_rank = _count_preceding_duplicates(item_vectors)
    seed_items = np.lexsort((-item_norms, duplicate_rank >= n_candidates.min()))[
        :_INITIAL_SCAN_ITEMS
    ]
    thresholds = (
        np.maximum(
            thresholds,
            _lower_bounds(item_vectors[seed_items] @ query_vectors.T, n_candidates),
        )
        - tolerance
    )
    min_norms = np.divide(
        thresholds,
        query_norms,
        out=np.full(len(query_vectors), -np.inf),
        where=query_norms > 0,
    )

    for tile in np.array_split(
        np.argsort(min_norms), len(query_vectors) // _QUERIES_PER_TILE + 1
    ):
        eligible_items = np.flatnonzero(
            (item_norms >= min_norms[tile[0]])
            & (duplicate_rank < n_candidates[tile].max())
        )
        scores = item_vectors[eligible_items] @ query_vectors[tile].T
        is_candidate = scores >= np.maximum(
            thresholds[tile],
            _lower_bounds(scores, n_candidates[tile]) - tolerance[tile],
        )
        # All items tie for a zero query vector, so only the first ones can rank in its top k.
        is_candidate[n_candidates[tile].max() :, query_norms[tile] == 0] = False
        row, column = np.divmod(np.flatnonzero(is_candidate), len(tile))
        yield tile[column], eligible_items[row], scores[row, column]


def _lower_bounds(scores: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a lower bound on the ``ranks[j]``-th highest score in each column j, using the maxima of row groups."""
    if len(scores) > _LOWER_BOUND_GROUPS:
        truncated_scores = scores[: len(scores) - len(scores) % _LOWER_BOUND_GROUPS]
        scores = truncated_scores.reshape(-1, _LOWER_BOUND_GROUPS, len(ranks)).max(
            axis=0
        )
    sorted_scores = np.vstack([np.full(len(ranks), -np.inf), np.sort(scores, axis=0)])
    return sorted_scores[
        np.maximum(len(sorted_scores) - ranks, 0), np.arange(len(ranks))
    ]


def _count_preceding_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical vectors that precede each vector and therefore outrank it in every tie-break."""
    _, group_ids = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(group_ids, kind="stable")
    return _index_within_run(group_ids[order])[np.argsort(order)]


def _index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def solve_non_negative(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``x'Gx - 2t'x`` subject to ``x >= 0`` for a batch of positive definite systems.

    Murty's principal pivoting moves one variable at a time between the free and active sets, and terminates at the
    exact optimum.
    """
    solution = np.zeros_like(target)
    is_free = target > 0
    tolerance = 1e-11 * np.abs(target).max(axis=1, keepdims=True)
    identity = np.eye(target.shape[1])
    pending = np.arange(len(target))
    while len(pending):
        matrix = gram[pending]
        rhs = target[pending]
        mask = is_free[pending]
        reduced = np.where(mask[:, :, None] & mask[:, None, :], matrix, identity)
        x = np.linalg.solve(reduced, np.where(mask, rhs, 0.0)[:, :, None])
        gradient = (matrix @ x)[:, :, 0] - rhs
        solution[pending] = x[:, :, 0]
        violations = (
            np.where(mask, x[:, :, 0] * matrix.diagonal(axis1=1, axis2=2), gradient)
            < -tolerance[pending]
        )
        unconverged = violations.any(axis=1)
        pending = pending[unconverged]
        is_free[pending, violations[unconverged].argmax(axis=1)] ^= True
    return np.maximum(solution, 0.0)


def label_components(edges: pa.Table) -> pa.Table:
    """Map each node in one category's ``a, b`` edge list to the ``root`` node of its connected component."""
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    root = np.arange(len(endpoints.dictionary))
    while (a != b).any():
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
    category = pa.repeat(edges["category"][0], len(root))
    return pa.table(
        {
            "category": category,
            "node": endpoints.dictionary,
            "root": endpoints.dictionary.take(root),
        }
    )


def peel_low_degree_nodes(edges: pa.Table, min_degree: int) -> pa.Table:
    """Run k-core peeling on a batch of edges and return the users and products that fall below ``min_degree``.

    ``user_links`` and ``product_links`` are global degrees, and edges outside this batch are assumed to remain.
    Any node removed here would therefore also be removed from the full graph.
    """
    users, products = (
        edges[name].combine_chunks().dictionary_encode()
        for name in ("user_id", "product_id")
    )
    n_users = len(users.dictionary)
    endpoints = np.stack(
        [users.indices.to_numpy(), products.indices.to_numpy() + n_users]
    )
    degree = np.zeros(n_users + len(products.dictionary), dtype=np.int64)
    degree[endpoints] = np.stack(
        [edges["user_links"].to_numpy(), edges["product_links"].to_numpy()]
    )
    while (drop_mask := (degree[endpoints] < min_degree).any(axis=0)).any():
        np.subtract.at(degree, endpoints[:, drop_mask].ravel(), 1)
        endpoints = endpoints[:, ~drop_mask]
    removed_nodes = np.flatnonzero(degree < min_degree)
    return pa.table(
        {
            "category": pa.repeat(edges["category"][0], len(removed_nodes)),
            "side": pa.array(
                np.where(removed_nodes < n_users, "user", "product"),
                users.dictionary.type,
            ),
            "entity_id": pa.concat_arrays([users.dictionary, products.dictionary]).take(
                removed_nodes
            ),
        }
    )


def deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on the integer column ``key``."""
    for batch in batches:
        _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def collapse_line_runs(
    batches: Iterator[pa.RecordBatch], fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Aggregate consecutive dump lines with the same ``_RUN_KEY`` into one row.

    The last run of each batch is buffered, since it may continue in the next batch.
    """
    carryover = []
    for batch in batches:
        lines = pa.concat_batches([*carryover, batch])
        key_changes = [
            np.asarray(pc.not_equal(lines[name][1:], lines[name][:-1]))
            for name in _RUN_KEY
        ]
        run_starts = np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)
        yield _aggregate_runs(lines[: run_starts[-1]], run_starts, fields)
        carryover = [lines[run_starts[-1] :]]
    for lines in carryover:
        yield _aggregate_runs(lines, np.array([0, len(lines)]), fields)


def _aggregate_runs(
    lines: pa.RecordBatch, bounds: np.ndarray, fields: Sequence[str]
) -> pa.RecordBatch:
    """Return one row per run in ``bounds``: its boundaries, malformed lines and the last ``value`` per ``field``."""
    first, last = bounds[:-1], bounds[1:] - 1
    run_idx = np.repeat(np.arange(len(first)), np.diff(bounds))
    field_idx = pc.index_in(lines["field"], pa.array(fields)).fill_null(-1).to_numpy()
    field_rows = np.flatnonzero(field_idx >= 0)
    malformed_rows = np.flatnonzero(lines["bad"].is_valid())
    latest_rows = np.full((len(fields), len(first)), -1)
    np.maximum.at(latest_rows, (field_idx[field_rows], run_idx[field_rows]), field_rows)
    malformed = pa.StructArray.from_arrays(
        [lines["seq"].take(malformed_rows), lines["bad"].take(malformed_rows)],
        ["seq", "line"],
    )
    return pa.record_batch(
        {
            **{name: lines[name].take(first) for name in _RUN_KEY},
            "opened": pc.equal(lines["role"].take(first), "open"),
            "closed": pc.equal(lines["role"].take(last), "close"),
            "first_seq": lines["seq"].take(first),
            "last_seq": lines["seq"].take(last),
            "field_lines": np.bincount(run_idx[field_rows], minlength=len(first)),
            "malformed": to_list_array(
                malformed, np.bincount(run_idx[malformed_rows], minlength=len(first))
            ),
            **{
                name: lines["value"].take(pa.array(row_idx, mask=row_idx < 0))
                for name, row_idx in zip(fields, latest_rows)
            },
        }
    )
