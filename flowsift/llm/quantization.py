"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4

_NUM_CODEWORDS = 256
_POINTS_PER_CENTROID = 32
_KMEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 8192
_CELLS_PER_STEP = 1 << 18


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's `k` nearest centroids, nearest first."""
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    results = []
    for chunk in np.array_split(
        points, len(points) * len(centroids) // _CELLS_PER_STEP + 1
    ):
        distance_scores = half_sq_norms - chunk @ centroids.T
        order = (
            distance_scores.argmin(axis=1, keepdims=True)
            if k == 1
            else distance_scores.argsort(axis=1)
        )
        results.append(order[:, :k].copy())
    return np.concatenate(results)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    points = rng.permutation(points)[: k * _POINTS_PER_CENTROID]
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)[:, 0]
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)


def _calibrate_num_probes(
    sample: np.ndarray, centroids: np.ndarray, cosine: float, recall: float
) -> int:
    """Return the minimum probe count that reaches `recall` on synthetic pairs of similarity `cosine`."""
    rng = np.random.default_rng(1)
    points = rng.choice(sample, _CALIBRATION_PAIRS)
    orthogonal = rng.standard_normal(points.shape, np.float32)
    orthogonal -= (orthogonal * points).sum(axis=1, keepdims=True) * points
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    rotated = cosine * points + (1 - cosine**2) ** 0.5 * orthogonal

    first_hit_ranks = []
    for chunk in np.array_split(np.arange(_CALIBRATION_PAIRS), 32):
        point_lists, rotated_lists = (
            _nearest_centroids(side[chunk], centroids, len(centroids))
            for side in (points, rotated)
        )
        is_hit = (point_lists == rotated_lists[:, :1]) | (
            rotated_lists == point_lists[:, :1]
        )
        first_hit_ranks.append(is_hit.argmax(axis=1))
    return (
        int(np.quantile(np.concatenate(first_hit_ranks), recall, method="higher")) + 1
    )


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantizer: coarse centroids, per-subspace codebooks and the number of lists to probe."""

    centres: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, cosine: float, recall: float
    ) -> Quantizer:
        """Fit on a sample, calibrating probes to reach `recall` at a similarity of exactly `cosine`."""
        rng = np.random.default_rng(0)
        sample = sample.astype(np.float32)
        centroids = _k_means(sample, n_lists, rng)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)[:, 0]]
        codebooks = np.stack(
            [
                _k_means(subvectors, _NUM_CODEWORDS, rng)
                for subvectors in _split_subspaces(residuals)
            ]
        )
        return cls(
            centroids,
            codebooks,
            _calibrate_num_probes(sample, centroids, cosine, recall),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's probe lists (assigned list first), PQ codes and reconstruction error."""
        probe_lists = _nearest_centroids(vectors, self.centres, self.probes)
        residuals = _split_subspaces(vectors - self.centres[probe_lists[:, 0]]).astype(
            np.float32
        )
        codes = np.hstack(
            [
                _nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes.T[:, :, None], axis=1
        )
        return (
            probe_lists,
            codes.astype(np.uint8),
            np.sqrt(np.square(errors).sum(axis=(0, 2))),
        )

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return asymmetric squared distances from a list's codes to queries, using subspace lookup tables."""
        residuals = (queries - self.centres[list_id]).astype(np.float32)
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for codebook, subvectors, subspace_codes in zip(
            self.codebooks, _split_subspaces(residuals), codes.T
        ):
            lookup_table = (-2 * codebook) @ subvectors.T
            lookup_table += np.square(codebook).sum(axis=1, keepdims=True)
            distances += lookup_table.take(subspace_codes, axis=0)
        return distances
