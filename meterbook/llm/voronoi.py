"""Spherical Voronoi partitioning, with inner-product bounds derived from per-cell statistics.

An inner product equals |q| |x| cos(angle), and angles satisfy the triangle inequality, so the distance
bounds of the Voronoi kNN join (Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce")
still apply. All bounds assume unit-norm queries, since a query's norm does not affect its ranking.
"""

from dataclasses import dataclass

import numpy as np

# Angles are padded by far more than their rounding error, so a bound never prunes a true neighbour.
_TOLERANCE = 1e-5
_KMEANS_ITERATIONS = 5


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.linalg.norm(vectors.astype(float, copy=False), axis=1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = lengths(vectors)[:, None]
    return np.divide(vectors, norms, out=np.zeros(vectors.shape), where=norms > 0)


def compute_angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the angle between each vector and each pivot. Zero vectors are orthogonal to all pivots."""
    return np.arccos(np.clip(_l2_normalise(vectors) @ pivots.T, -1, 1))


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose 1 to ``max_pivots`` unit vectors with a few iterations of spherical k-means on a shuffled sample."""
    unit_vectors = _l2_normalise(sample[lengths(sample) > 0])
    if not len(unit_vectors):
        return np.eye(1, sample.shape[1])
    pivots = unit_vectors[:max_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros(pivots.shape)
        np.add.at(cluster_sums, (unit_vectors @ pivots.T).argmax(axis=1), unit_vectors)
        pivots = np.where(
            lengths(cluster_sums)[:, None] > 0, _l2_normalise(cluster_sums), pivots
        )
    return pivots


@dataclass(frozen=True)
class QueryCells:
    """Statistics for the Voronoi cells that contain queries.

    Attributes:
        counts: The number of queries in each cell.
        radii: The maximum angle between each cell's pivot and its queries.
        floors: For each cell, a lower bound on the k-th nearest neighbour score of any of its queries.
    """

    pivots: np.ndarray
    counts: np.ndarray
    radii: np.ndarray
    floors: np.ndarray

    def enclose(self, query_angles: np.ndarray) -> np.ndarray:
        """Given each query's angles to the pivots, return a mask of the cells whose bounds apply to it."""
        return query_angles <= self.radii + _TOLERANCE / 2

    def need(self, vectors: np.ndarray) -> np.ndarray:
        """Return a (vector, cell) mask that is true where the vector could be a neighbour of a query in the cell."""
        min_angles = np.maximum(
            compute_angles(vectors, self.pivots) - self.radii - _TOLERANCE, 0
        )
        return (
            lengths(vectors)[:, None] * (np.cos(min_angles) + _TOLERANCE) >= self.floors
        )

    def groups(self, max_queries: int) -> np.ndarray:
        """Assign group ids to nearby cells so that each group has at most ``max_queries`` queries or a single cell."""
        group_ids = np.full(len(self.counts), -1)
        similarity = self.pivots @ self.pivots.T
        while (unassigned := np.flatnonzero(group_ids < 0)).size:
            seed = unassigned[self.counts[unassigned].argmax()]
            nearest_cells = unassigned[
                np.lexsort((-similarity[seed, unassigned], unassigned != seed))
            ]
            num_cells = max(
                np.searchsorted(
                    np.cumsum(self.counts[nearest_cells]), max_queries, "right"
                ),
                1,
            )
            group_ids[nearest_cells[:num_cells]] = group_ids.max() + 1
        return group_ids


def compute_score_lower_bound(
    radius: float, candidate_angles: np.ndarray, candidate_norms: np.ndarray, k: int
) -> float:
    """Return a lower bound on the ``k``-th highest candidate score for any query within ``radius`` of a pivot.

    Args:
        candidate_angles: An upper bound on each candidate vector's angle to the pivot.
    """
    if len(candidate_angles) < k:
        return -np.inf
    max_angles = np.minimum(candidate_angles + radius + _TOLERANCE, np.pi)
    return np.partition(candidate_norms * np.cos(max_angles), -k)[-k]
