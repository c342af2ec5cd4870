"""Nearest-neighbour search between two bounded blocks of points, and the Voronoi partitioning that defines them."""

from collections.abc import Iterator

import numpy as np

# Number of distances held in memory at a time (16 MB).
DISTANCES_PER_CHUNK = 1 << 21


def find_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            sq_dists.argmin(axis=1)
            for _, sq_dists, _ in _squared_distances(points, centroids)
        ]
    )


def fit_centroids(sample: np.ndarray, n_cells: int, n_iter: int = 5) -> np.ndarray:
    """Fit k-means centroids with Lloyd's algorithm. They affect the cost of an exact search, never its results."""
    centroids = np.unique(sample[:n_cells], axis=0)
    for _ in range(n_iter):
        _, labels, sizes = np.unique(
            find_nearest_centroid(sample, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.unique(
            np.transpose([np.bincount(labels, column) / sizes for column in sample.T]),
            axis=0,
        )
    return centroids


def find_cells_within_radius(
    points: np.ndarray,
    assigned_cells: np.ndarray,
    radii: np.ndarray,
    centroids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return (point indices, cells) for the cells within each point's radius, excluding its assigned cell.

    The distance to a cell is bounded below by the distance to the hyperplane halfway between that cell's centroid
    and the point's assigned centroid.
    """
    matches = []
    chunks = zip(
        _squared_distances(points, centroids),
        _squared_distances(centroids[assigned_cells], centroids),
    )
    for (rows, sq_dists, error), (_, centroid_sq_dists, centroid_error) in chunks:
        assigned_idx = np.arange(len(rows)), assigned_cells[rows]
        sq_dist_diffs = np.fmax(
            sq_dists * (1 - 1e-9) - (sq_dists[assigned_idx] + 2 * error)[:, None], 0
        )
        lower_bounds = sq_dist_diffs / (
            2 * np.sqrt(np.fmax(centroid_sq_dists + centroid_error[:, None], 1e-12))
        )
        within_radius = ~(lower_bounds > np.maximum(radii[rows], 1e-12)[:, None])
        within_radius[assigned_idx] = False
        local_idx, cells = np.nonzero(within_radius)
        matches.append((rows[local_idx], cells))
    return tuple(map(np.concatenate, zip(*matches)))


def find_nearest_pairs(
    queries: np.ndarray,
    query_ids: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return (query indices, point ids, distances) for each query's k nearest neighbours within its radius.

    Self-matches are excluded and ties go to the lower id. Approximate distances are only used to prune candidates;
    the remaining distances are computed exactly.
    """
    matches = []
    for rows, sq_dists, error in _squared_distances(queries, points):
        sq_cutoffs = radii[rows] ** 2
        if len(points) > k and np.isinf(sq_cutoffs).any():
            sq_cutoffs = np.fmin(sq_cutoffs, np.partition(sq_dists, k, axis=1)[:, k])
        is_pruned = sq_dists > (sq_cutoffs * (1 + 1e-9) + 2 * error)[:, None]
        local_idx, point_idx = np.divmod(np.flatnonzero(~is_pruned), len(points))
        is_distinct = query_ids[rows[local_idx]] != point_ids[point_idx]
        query_idx = rows[local_idx[is_distinct]]
        point_idx = point_idx[is_distinct]
        distances = np.sqrt(((queries[query_idx] - points[point_idx]) ** 2).sum(axis=1))
        order = np.lexsort((point_ids[point_idx], distances, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        matches.append(
            (query_idx[top_k], point_ids[point_idx[top_k]], distances[top_k])
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _squared_distances(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query indices, squared distances to all points, rounding error bounds) for each chunk of queries.

    Since |q - p|^2 = |q|^2 - 2 dot(q, p) + |p|^2, appending two coordinates reduces this to one matrix product.
    """
    origin = np.median(points, axis=0)
    queries = queries - origin
    points = points - origin
    sq_norms = (queries**2).sum(axis=1)
    left = np.column_stack([queries, sq_norms, np.ones(len(queries))])
    right = np.vstack([-2 * points.T, np.ones(len(points)), (points**2).sum(axis=1)])
    chunk_size = max(1, DISTANCES_PER_CHUNK // len(points))
    for rows in np.split(
        np.arange(len(queries)), range(chunk_size, len(queries), chunk_size)
    ):
        yield rows, left[rows] @ right, 1e-12 * sq_norms[rows]
