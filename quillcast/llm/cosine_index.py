"""Inverted file (IVF) index of unit vectors, for cosine similarity search that probes only a few cells."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from quillcast.llm.tasks import equal_key_slices

VECTORS_PER_CELL = 128
PROBES = 32

_KMEANS_ITERATIONS = 6
_VECTORS_PER_TILE = 2048


class CosineIndex:
    """Deterministic IVF index that assigns each vector to its nearest spherical k-means centroid.

    A search scans the ``probes`` nearest cells, each of about ``VECTORS_PER_CELL`` vectors, regardless of the total
    cell count. Cell size is not capped. If the probes would cover every cell, one cell is used and the search is exact.
    """

    def __init__(self, unit_vectors: np.ndarray, probes: int = PROBES) -> None:
        num_cells = math.ceil(len(unit_vectors) / VECTORS_PER_CELL)
        self._centres, cell_ids = _fit_spherical_kmeans(
            unit_vectors, num_cells if num_cells > probes else 1
        )
        self._probes = min(probes, len(self._centres))
        self._numbers = np.argsort(cell_ids, kind="stable")
        self._directions, cell_ids = (
            unit_vectors[self._numbers],
            cell_ids[self._numbers],
        )
        self._tiles = [
            (cell_ids[tile.start], tile)
            for tile in equal_key_slices(
                cell_ids, np.arange(len(cell_ids)) // _VECTORS_PER_TILE
            )
        ]

    def close_pairs(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query rows, vector ids, cosines >= ``threshold``) for unit-length queries."""
        for query_rows, tile in self.visits(queries):
            similarities = queries[query_rows] @ self._directions[tile].T
            rows, cols = np.divmod(
                np.flatnonzero(similarities >= threshold), similarities.shape[1]
            )
            if len(rows):
                yield query_rows[rows], self._numbers[tile][cols], similarities[
                    rows, cols
                ]

    def visits(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield row indices into ``queries`` and the slice of indexed vectors to compare them with."""
        similarities = queries @ self._centres.T
        nearest_cells = np.argpartition(similarities, -self._probes)[:, -self._probes :]
        probed = np.zeros(similarities.shape[::-1], bool)
        probed[nearest_cells, np.arange(len(queries))[:, None]] = True
        for cell, tile in self._tiles:
            if len(query_rows := np.flatnonzero(probed[cell])):
                yield query_rows, tile


def normalized(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their norms. All-zero rows are left unchanged."""
    norms = np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)
    return vectors / norms[:, None], norms


def _fit_spherical_kmeans(
    unit_vectors: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit spherical k-means and return the centroids and each vector's cluster assignment."""
    centroids = unit_vectors[
        np.random.default_rng(0).choice(len(unit_vectors), num_clusters, replace=False)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(unit_vectors, centroids)
        sums = np.stack(
            [
                np.bincount(assignments, component, num_clusters)
                for component in unit_vectors.T
            ],
            axis=1,
        )
        centroids = np.where(
            sums.any(axis=1)[:, None], normalized(sums)[0], centroids
        ).astype(unit_vectors.dtype)
    # Duplicate vectors produce duplicate centroids. Drop the resulting empty cells so they do not waste probes.
    non_empty, assignments = np.unique(
        _nearest_centroids(unit_vectors, centroids), return_inverse=True
    )
    return centroids[non_empty], assignments


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    tiles = np.split(
        unit_vectors, range(_VECTORS_PER_TILE, len(unit_vectors), _VECTORS_PER_TILE)
    )
    return np.concatenate([(tile @ centroids.T).argmax(axis=1) for tile in tiles])
