"""Voronoi partitioning for the exact top-k join: cells around pivots, and a search radius for each cell.

Inner product is not a distance metric, so vectors are first mapped onto a common sphere. Each candidate gets an extra
component that raises its norm to the maximum candidate norm. Queries are scaled to that norm, preserving their rankings.
This reduces maximum inner product search to nearest-neighbour search (Bachrach et al., RecSys 2014).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ardoise.llm.arrays import from_list_array, get_parent_indices, concat_ranges

# Bounds are widened by this fraction of the radius, well above the floating-point error in any distance.
_DISTANCE_TOLERANCE = 1e-5


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with `dim` columns, truncating or zero-padding each row."""
    values, offsets = from_list_array(vectors)
    columns = concat_ranges(0, np.diff(offsets))
    matrix = np.zeros((len(vectors), dim), dtype)
    in_bounds = columns < dim
    matrix[get_parent_indices(offsets)[in_bounds], columns[in_bounds]] = values[
        in_bounds
    ]
    return matrix


@dataclass(frozen=True)
class Sphere:
    """A sphere whose radius is the maximum candidate norm, in one more than the maximum candidate dimension."""

    width: int
    radius: float

    def of_candidates(self, vectors: pa.Array) -> np.ndarray:
        points = to_matrix(vectors, self.width + 1)
        points[:, -1] = np.sqrt(np.maximum(self.radius**2 - (points**2).sum(axis=1), 0))
        return points

    def of_queries(self, vectors: pa.Array) -> np.ndarray:
        points = np.pad(to_matrix(vectors, self.width), ((0, 0), (0, 1)))
        return (
            points
            * self.radius
            / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        )


def pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot."""
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def compute_search_radii(
    sphere: Sphere,
    pivots: np.ndarray,
    query_radii: np.ndarray,
    nearest: pa.Table,
    k: int,
) -> np.ndarray:
    """Return, for each cell, a radius around its pivot that contains the top `k` candidates of all its queries.

    `query_radii` holds each cell's maximum query-to-pivot distance q, and `nearest` the `cell` and `distance` of each
    cell's nearest candidates. By the triangle inequality, if `k` candidates lie within r of the pivot, they lie within
    r + q of every query, and any candidate at least as close to a query lies within r + 2q of the pivot.
    """
    if len(nearest) < k:
        return np.full(len(pivots), np.inf)
    upper_bounds = (
        pairwise_distances(pivots, pivots)[:, nearest["cell"].to_numpy()]
        + nearest["distance"].to_numpy()
    )
    return (
        np.partition(upper_bounds, k - 1)[:, k - 1]
        + 2 * query_radii
        + _DISTANCE_TOLERANCE * sphere.radius
    )


def group_cells(pivots: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily group nearby cells until a group has `capacity` queries. Return each cell's group, or -1 if empty."""
    groups = np.full(len(pivots), -1)
    distances = pairwise_distances(pivots, pivots)
    while len(unassigned := np.flatnonzero((groups < 0) & (sizes > 0))):
        by_distance = unassigned[
            np.argsort(
                distances[unassigned[sizes[unassigned].argmax()], unassigned],
                kind="stable",
            )
        ]
        groups[
            by_distance[: 1 + np.searchsorted(np.cumsum(sizes[by_distance]), capacity)]
        ] = (groups.max() + 1)
    return groups
