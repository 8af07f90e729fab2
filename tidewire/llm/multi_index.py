"""The inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells defined by one codebook per vector half."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_LLOYD_STEPS = 8
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class MultiIndex:
    """Cell ``i * len(back) + j`` holds the vectors whose halves are nearest to ``front[i]`` and ``back[j]``."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_codewords: int, rng: np.random.Generator
    ) -> "MultiIndex":
        halves = np.split(sample.astype(np.float32), [sample.shape[1] // 2], axis=1)
        return cls(
            *(
                _k_means(half, min(n_codewords, len(sample)), rng).astype(np.float64)
                for half in halves
            )
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's nearest cell, then its second nearest, and so on (vectorized multi-sequence algorithm).

        With both codebooks sorted by distance, distances increase along the rows and columns of the grid. The next
        cell is therefore the nearest in a frontier that holds the first unvisited cell of each row reached so far.
        """
        front, back = np.split(vectors, [self.front.shape[1]], axis=1)
        row_dists = _centroid_distances(front, self.front)
        col_dists = _centroid_distances(back, self.back)
        rows = np.argsort(row_dists, axis=1, kind="stable")
        columns = np.argsort(col_dists, axis=1, kind="stable")
        row_dists = np.sort(row_dists)
        col_dists = np.pad(np.sort(col_dists), [(0, 0), (0, 1)], constant_values=np.inf)
        vector_idx = np.arange(len(vectors))
        next_column = np.zeros(rows.shape, np.int64)
        frontier = row_dists + col_dists[:, :1]
        for step in range(len(self.front) * len(self.back)):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_idx, row]
            yield rows[vector_idx, row] * len(self.back) + columns[vector_idx, column]
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + col_dists[vector_idx, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        return np.stack(list(islice(self.traverse(vectors), n_cells)), axis=1)

    def cells_for_recall(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` on pairs at exactly ``cosine``, the worst-case matches.

        The sample may contain no such pairs, so its vectors are rotated by that angle in random directions.
        """
        queries = sample[rng.integers(len(sample), size=_TRIAL_PAIRS)]
        orthogonal = rng.standard_normal(queries.shape)
        orthogonal -= queries * (orthogonal * queries).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        target_cells = next(
            self.traverse(cosine * queries + np.sqrt(1 - cosine**2) * orthogonal)
        )
        hits = 0
        for n_probes, cells in enumerate(self.traverse(queries), 1):
            hits += np.count_nonzero(cells == target_cells)
            if hits >= recall * _TRIAL_PAIRS:
                break
        return n_probes


def _centroid_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm, which does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_STEPS):
        nearest = _centroid_distances(points, codebook).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=n_clusters)
        sums = np.stack(
            [np.bincount(nearest, component, n_clusters) for component in points.T],
            axis=1,
        )
        codebook[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return codebook
