"""Cross-polytope LSH: randomly rotate a vector and hash it to the nearest signed axis."""

from __future__ import annotations

import numpy as np

_ROUNDS = 3
_CELLS_PER_BATCH = 1 << 21


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). n must be a power of two."""
    size, stride = len(columns), 1
    while stride < size:
        halves = columns.reshape(size // (2 * stride), 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
        stride *= 2
    return columns.reshape(size, -1) / np.sqrt(size)


class CrossPolytopeHash:
    """Hashes a vector's direction to one of ``2 ** bits`` buckets in each of ``tables`` independent tables.

    A bucket id concatenates enough polytope hashes to fill the bits; the last may use a subset of the axes.
    Each rotation consists of three rounds of random sign flips and a Hadamard transform.
    """

    def __init__(self, dimensions: int, tables: int, bits: int, seed: int = 0):
        self.tables, self.buckets = tables, 1 << bits
        self.width = 1 << (dimensions - 1).bit_length()
        polytope_bits = self.width.bit_length()
        self._axes = [
            1 << (min(polytope_bits, bits - offset) - 1)
            for offset in range(0, bits, polytope_bits)
        ]
        self._signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (tables, len(self._axes), _ROUNDS, self.width, 1)
        )

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        unit_vectors = self._unit_columns(vectors)
        buckets = np.zeros((len(vectors), self.tables), np.int64)
        for table in range(self.tables):
            for scores in self._nearness(unit_vectors, table):
                buckets[:, table] = buckets[:, table] * scores.shape[1] + scores.argmax(
                    axis=1
                )
        return buckets

    def probe(self, vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return the buckets in one table most likely to hold each vector's neighbours, its own bucket first.

        A vertex's cost is its squared score gap to the nearest vertex. A bucket's cost is the sum over its vertices.
        """
        batch_size = max(1, _CELLS_PER_BATCH // (2 * self.width * probes))
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return np.concatenate([self._probe(batch, table, probes) for batch in batches])

    def _probe(self, vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        buckets, costs = np.zeros((len(vectors), 1), np.int64), np.zeros(
            (len(vectors), 1)
        )
        for scores in self._nearness(self._unit_columns(vectors), table):
            vertices = np.argsort(-scores, axis=1, kind="stable")[:, :probes]
            gaps = scores.max(axis=1, keepdims=True) - np.take_along_axis(
                scores, vertices, axis=1
            )
            # Prune candidates: for prefix i and vertex j, (i + 1) * (j + 1) combinations are at least as good.
            i, j = np.nonzero(
                np.outer(
                    *(np.arange(1, ranked.shape[1] + 1) for ranked in (costs, gaps))
                )
                <= probes
            )
            costs, buckets = (
                costs[:, i] + gaps[:, j] ** 2,
                buckets[:, i] * scores.shape[1] + vertices[:, j],
            )
            best = np.argsort(costs, axis=1, kind="stable")[:, :probes]
            costs, buckets = np.take_along_axis(
                costs, best, axis=1
            ), np.take_along_axis(buckets, best, axis=1)
        return buckets

    def _nearness(self, unit_vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the inner products of the rotated vectors with the vertices of each polytope in a table."""
        products = []
        for num_axes, round_signs in zip(self._axes, self._signs[table]):
            rotated = unit_vectors
            for signs in round_signs:
                rotated = hadamard_transform(rotated * signs)
            products.append(np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T)
        return products

    def _unit_columns(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.width, len(vectors)))
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        return unit_vectors
