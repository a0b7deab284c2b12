"""NumPy kernels for the pivot index: key assignment, routing and search, one block at a time.

Since ``2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``, a vector with norm at most ``L`` can only meet a
score threshold ``t`` if it lies within ``sqrt(|q|^2 + L^2 - 2t)`` of the query: the search radius.
By the triangle inequality, its distance to any pivot then differs from the query's by at most that
radius.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfrank.plans.shipping import runs_on_executors

ANNULUS_SIZE = 256
ROWS_PER_BATCH = 1024
LLOYD_STEPS = 4

# Relative tolerance for widening distance bounds; far larger than any rounding error.
DISTANCE_TOLERANCE = 1e-6
NO_SCORE = np.iinfo(np.int64).min
TOP_SCORE = np.iinfo(np.int64).max


@runs_on_executors
def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(-1, width)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Return up to ``count`` centroids from a few k-means iterations on a pre-shuffled sample."""
    pivots = np.unique(sample[:count], axis=0).astype(float)
    for _ in range(LLOYD_STEPS):
        nearest = _find_nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def keys_of(vectors: pa.Array, pivots: np.ndarray) -> pa.StructArray:
    """Return each vector's nearest ``pivot``, its ``distance`` to it and its norm (``length``)."""
    matrix = as_matrix(vectors, pivots.shape[1])
    nearest = _find_nearest_pivots(matrix, pivots)
    fields = [nearest, _l2_norms(matrix - pivots[nearest]), _l2_norms(matrix)]
    return pa.StructArray.from_arrays(fields, ["pivot", "distance", "length"])


def route_blocks(
    batches: Iterator[pa.RecordBatch],
    pivots: np.ndarray,
    extents: list[tuple[int, float, float]],
) -> Iterator[pa.RecordBatch]:
    """For each block and pivot, yield the queries in range and the distance interval to search.

    ``extents`` lists each pivot with the maximum distance and maximum norm of its vectors.
    """
    for block in (row.values for batch in batches for row in batch["queries"]):
        _, thresholds, vectors = _unpack(block, pivots)
        norms = _l2_norms(vectors)
        for pivot, max_distance, max_norm in extents:
            distances = _l2_norms(vectors - pivots[pivot])
            search_radii = _search_radius(norms, distances, max_norm, thresholds)
            if (in_range := distances - search_radii <= max_distance).any():
                queries = block.filter(in_range)
                yield pa.record_batch(
                    {
                        "pivot": [pivot],
                        "nearest": [(distances - search_radii)[in_range].min()],
                        "farthest": [(distances + search_radii)[in_range].max()],
                        "queries": pa.ListArray.from_arrays([0, len(queries)], queries),
                    }
                )


def search_shards(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, k: int, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    """For each block and shard, yield each query's top ``k`` matches that meet its threshold."""
    for batch in batches:
        for pivot, block, shard in zip(
            batch["pivot"], batch["queries"], batch["members"]
        ):
            queries = _unpack(block.values, pivots)
            members = _unpack(shard.values, pivots)
            yield _search_annuli(pivots[pivot.as_py()], queries, members, k, skip_own)


def _search_annuli(
    pivot: np.ndarray, block: tuple, shard: tuple, k: int, skip_own: bool
) -> pa.RecordBatch:
    """Search annuli nearest first, raising the score thresholds to shrink the search radii."""
    (query_ids, thresholds, queries), (radii, ids, vectors) = block, shard
    distances = _l2_norms(queries - pivot)
    norms = _l2_norms(queries)
    best_scores, best_ids = np.full((2, len(queries), k), NO_SCORE)

    starts = np.arange(0, len(ids), ANNULUS_SIZE)
    inner_radii = radii[starts]
    outer_radii = np.maximum.reduceat(radii, starts)
    max_norms = np.maximum.reduceat(_l2_norms(vectors), starts)
    lower_bounds = np.maximum(
        inner_radii[:, None] - distances, distances - outer_radii[:, None]
    )
    for annulus in np.argsort(lower_bounds.mean(axis=1)):
        search_radii = _search_radius(norms, distances, max_norms[annulus], thresholds)
        if not len(active := np.flatnonzero(lower_bounds[annulus] <= search_radii)):
            continue
        span = slice(starts[annulus], starts[annulus] + ANNULUS_SIZE)
        scores = _inner_products(
            queries[active], vectors[span], norms.max() * max_norms[annulus]
        )
        if skip_own:
            scores[query_ids[active, None] == ids[span]] = NO_SCORE
        meets_threshold = scores.max(axis=1) >= thresholds[active]
        rows = active[meets_threshold]
        scores = scores[meets_threshold]
        scores[scores < thresholds[rows, None]] = NO_SCORE
        scores = np.hstack([best_scores[rows], scores])
        candidate_ids = np.hstack([best_ids[rows], np.tile(ids[span], (len(rows), 1))])
        order = np.lexsort((candidate_ids, ~scores))[:, :k]
        best_scores[rows] = np.take_along_axis(scores, order, axis=1)
        best_ids[rows] = np.take_along_axis(candidate_ids, order, axis=1)
        thresholds = np.maximum(thresholds, best_scores[:, -1])

    found = np.nonzero(best_scores > NO_SCORE)
    return pa.record_batch(
        {
            "query_id": query_ids[found[0]],
            "vec_id": best_ids[found],
            "score": best_scores[found],
        }
    )


def _search_radius(
    norms: np.ndarray, distances: np.ndarray, max_norm: float, thresholds: np.ndarray
) -> np.ndarray:
    radii = np.sqrt(np.maximum(norms**2 + max_norm**2 - 2.0 * thresholds, 0))
    return np.where(
        thresholds > -TOP_SCORE,
        radii + DISTANCE_TOLERANCE * (norms + distances + max_norm),
        np.inf,
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, bound: float
) -> np.ndarray:
    """Compute exact inner products, saturating at the bigint limits. Doubles are exact to 2**53."""
    rounded = queries.astype(float) @ vectors.astype(float).T
    if bound < 2.0**52:
        return rounded.astype(np.int64)
    wrapped = queries @ vectors.T
    limit = np.where(rounded > 0, TOP_SCORE, -TOP_SCORE)
    return np.where(
        np.abs(rounded - wrapped) < 2.0**62, np.maximum(wrapped, -TOP_SCORE), limit
    )


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    offsets = (pivots**2).sum(axis=1) / 2
    batches = np.split(vectors, range(ROWS_PER_BATCH, len(vectors), ROWS_PER_BATCH))
    return np.concatenate(
        [(offsets - batch @ pivots.T).argmin(axis=1) for batch in batches]
    )


def _unpack(entries: pa.StructArray, pivots: np.ndarray) -> tuple[np.ndarray, ...]:
    *scalar_fields, vectors = entries.flatten()
    return *(field.to_numpy() for field in scalar_fields), as_matrix(
        vectors, pivots.shape[1]
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)
