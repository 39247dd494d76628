"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

KMEANS_PASSES = 12
CALIBRATION_QUERIES = 2_000
# Maximum number of distances or cosine similarities held in memory at once.
MAX_MATRIX_ENTRIES = 1 << 20


@dataclass(frozen=True)
class MultiIndex:
    """One codebook per vector half. Centroids ``i`` and ``j`` define cell ``i*k + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> MultiIndex:
        """Cluster the two halves of ``sample`` independently."""
        return cls(*(_fit_codebook(half, centroids) for half in _split_halves(sample)))

    @classmethod
    def calibrated(
        cls, sample: np.ndarray, centroids: int, threshold: float, recall: float
    ) -> tuple[MultiIndex, int]:
        """Return a fitted index and the probe count needed to reach ``recall`` on unseen vectors.

        Training vectors bias the centroids towards themselves, so they need fewer probes than the
        rest of the table. The first rows of ``sample`` are therefore held out for calibration.
        """
        holdout_size = min(CALIBRATION_QUERIES, len(sample) // 2)
        index = cls.fit(sample[holdout_size:], centroids)
        if not holdout_size:
            return index, index.cells
        return index, index.probes_for(sample, threshold, recall, holdout_size)

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def home_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        left, right = _split_halves(vectors)
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest cells, one row per vector."""
        return np.column_stack(list(islice(self._traverse(vectors), count)))

    def probes_for(
        self,
        sample: np.ndarray,
        threshold: float,
        recall: float,
        num_queries: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return the probe count at which the first ``num_queries`` vectors reach ``recall``.

        The target must be met both for real neighbours, found in the sample by brute force, and
        for synthetic worst-case neighbours placed exactly at the similarity threshold.
        """
        queries = sample[:num_queries]
        matched_ids, neighbours = _farthest_neighbours(queries, sample, threshold)
        target_cells = self.home_cells(
            np.vstack([_rotate_to_threshold(queries, threshold), neighbours])
        )
        query_ids, hits = np.append(np.arange(len(queries)), matched_ids), np.zeros(
            len(target_cells), bool
        )
        for probes, cells in enumerate(self._traverse(queries), 1):
            hits |= cells[query_ids] == target_cells
            if all(
                part.sum() >= recall * len(part)
                for part in np.split(hits, [len(queries)])
            ):
                return probes
        return self.cells

    def _traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's next nearest cell using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each row. The
        next cell is the nearest on the frontier, which holds the first unvisited cell of each row.
        """
        left, right = map(_distances, _split_halves(vectors), (self.first, self.second))
        rows = np.argsort(left, axis=1)
        columns = np.argsort(right, axis=1)
        left = np.sort(left, axis=1)
        right = np.pad(np.sort(right, axis=1), ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = left + right[:, :1]
        next_column = np.zeros(left.shape, np.int64)
        vector_ids = np.arange(len(vectors))
        for step in range(self.cells):
            row = frontier[:, : step + 1].argmin(axis=1)
            yield rows[vector_ids, row] * len(self.second) + columns[
                vector_ids, next_column[vector_ids, row]
            ]
            next_column[vector_ids, row] += 1
            frontier[vector_ids, row] = (
                left[vector_ids, row] + right[vector_ids, next_column[vector_ids, row]]
            )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def row_chunks(rows: int, columns: int) -> list[slice]:
    """Return row slices that keep each chunk of a matrix within :data:`MAX_MATRIX_ENTRIES`."""
    step = max(MAX_MATRIX_ENTRIES // max(columns, 1), 1)
    return [slice(start, start + step) for start in range(0, rows, step)]


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = row_chunks(len(points), len(centroids))
    return np.concatenate(
        [_distances(points[rows], centroids).argmin(axis=1) for rows in chunks]
    )


def _kmeans_plus_plus_init(points: np.ndarray, k: int) -> np.ndarray:
    """Pick up to ``k`` initial centroids with k-means++, which avoids picking near duplicates."""
    rng = np.random.default_rng(0)
    centroids = [points[0]]
    min_sq_dists = np.full(len(points), np.inf)
    while len(centroids) < k:
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(points - centroids[-1]).sum(axis=1)
        )
        if not min_sq_dists.any():
            break
        centroids.append(rng.choice(points, p=min_sq_dists / min_sq_dists.sum()))
    return np.array(centroids)


def _fit_codebook(points: np.ndarray, k: int) -> np.ndarray:
    centroids = _kmeans_plus_plus_init(points, k)
    for _ in range(KMEANS_PASSES):
        labels = _nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=k)
        for axis, coordinates in enumerate(points.T):
            sums = np.bincount(labels, coordinates, minlength=k)
            np.divide(
                sums, cluster_sizes, out=centroids[:, axis], where=cluster_sizes > 0
            )
    return centroids


def _farthest_neighbours(
    queries: np.ndarray, sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of queries with a neighbour in ``sample``, and each one's farthest.

    ``queries`` must be the first rows of ``sample``.
    """
    farthest = []
    for rows in row_chunks(len(queries), len(sample)):
        cosines = queries[rows] @ sample.T
        farthest.append(np.where(cosines >= threshold, cosines, np.inf).argmin(axis=1))
    farthest = np.concatenate(farthest)
    matched_ids = np.flatnonzero(farthest != np.arange(len(queries)))
    return matched_ids, sample[farthest[matched_ids]]


def _rotate_to_threshold(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Rotate each vector to a cosine similarity of ``threshold`` with the original.

    Directions are drawn at random according to the covariance of the data.
    """
    weights = np.random.default_rng(0).normal(size=(len(vectors), len(vectors)))
    directions = weights @ (vectors - vectors.mean(axis=0))
    orthogonal = directions - vectors * (directions * vectors).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return threshold * vectors + np.sqrt(1 - threshold**2) * orthogonal
