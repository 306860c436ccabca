"""Overlapping vector clusters from a compact residual quantizer that scales with table size.

A cell's centroid is the sum of one centroid from each of a few k-means codebooks, each fitted to
the residuals of the previous ones. Three codebooks of 256 centroids thus define 16 million cells.
"""

import math

import numpy as np

_MAX_CENTRES = 256
_KMEANS_ITERATIONS = 8


def fit_codebooks(sample: np.ndarray, num_cells: int) -> list[np.ndarray]:
    """Fit codebooks on the sample that partition the space into about ``num_cells`` cells."""
    num_levels = max(math.ceil(math.log(num_cells, _MAX_CENTRES)), 1)
    codebook_size = min(math.ceil(num_cells ** (1 / num_levels)), len(sample))
    rng = np.random.default_rng(0)
    residuals = sample
    codebooks = []
    for _ in range(num_levels):
        centroids = rng.choice(residuals, codebook_size, replace=False)
        for _ in range(_KMEANS_ITERATIONS):
            nearest = _squared_distances(residuals, centroids).argmin(axis=1)
            sums = np.zeros_like(centroids)
            counts = np.bincount(nearest, minlength=codebook_size)
            np.add.at(sums, nearest, residuals)
            centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
        residuals = residuals - centroids[nearest]
        codebooks.append(centroids)
    return codebooks


def nearest_cells(
    vectors: np.ndarray, codebooks: list[np.ndarray], k: int
) -> np.ndarray:
    """Find up to ``k`` distinct cells near each vector using beam search over the codebooks."""
    rows = np.arange(len(vectors))[:, None]
    cell_ids = np.zeros((len(vectors), 1), np.int64)
    residuals = vectors[:, None, :]
    for centroids in codebooks:
        distances = _squared_distances(
            residuals.reshape(-1, vectors.shape[1]), centroids
        )
        best = np.argsort(distances.reshape(len(vectors), -1), axis=1)[:, :k]
        parent_idx, centroid_idx = np.divmod(best, len(centroids))
        cell_ids = cell_ids[rows, parent_idx] * len(centroids) + centroid_idx
        residuals = residuals[rows, parent_idx] - centroids[centroid_idx]
    return cell_ids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
