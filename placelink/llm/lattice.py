"""Locality-sensitive hashing of unit vectors using E8 lattice cells (Jegou et al. 2008)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a cell to the cells that share a face with it.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row of 8 coordinates (Conway and Sloane 1982)."""
    integer_points = _nearest_even_points(points)
    half_integer_points = _nearest_even_points(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer_points, half_integer_points)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH that maps a vector to its cell and the ``probes`` nearest cells in each of ``tables`` tables.

    Each table projects onto ``blocks`` times 8 random orthogonal directions and decodes each block. Vectors
    are scaled so that a pair at the threshold has an RMS difference of ``spread`` per coordinate. With the
    defaults, such a pair shares a cell with 99.9% probability, and closer pairs more often. At a cosine
    threshold of 0.95, unrelated vectors collide at a rate of about 1 in 100,000. The hash is data-independent.
    """

    tables: int = 9
    blocks: int = 4
    probes: int = 5
    spread: float = 0.115
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return 64-bit cell hashes with shape (vectors, tables, probes + 1), sorted within each table."""
        threshold_distance = max(math.sqrt(2 - 2 * min_cosine), 1e-6)
        scaled = unit_vectors * (self.spread / threshold_distance)
        return np.stack(
            [self._cells_in_table(scaled, table) for table in range(self.tables)],
            axis=1,
        )

    def _cells_in_table(self, vectors: np.ndarray, table: int) -> np.ndarray:
        n_vectors, input_dim = vectors.shape
        projected_dim = 8 * self.blocks
        rng = np.random.default_rng([self.seed, table, input_dim])
        padded_dim = max(input_dim, projected_dim)
        projection = np.linalg.qr(rng.normal(size=(padded_dim, projected_dim))).Q[
            :input_dim
        ] * math.sqrt(padded_dim)
        points = (vectors @ projection + rng.uniform(0, 2, projected_dim)).reshape(
            -1, 8
        )
        centres = nearest_e8_points(points)

        # The hash is linear in the coordinates, so each neighbouring cell's hash differs by a constant offset.
        multipliers = rng.integers(-(2**63), 2**63, (self.blocks, 8))
        cell_hashes = (2 * centres).astype(np.int64).reshape(
            n_vectors, projected_dim
        ) @ multipliers.ravel()
        hash_offsets = (multipliers @ (2 * ROOTS).astype(np.int64).T).ravel()
        distance_to_face = (1 - (points - centres) @ ROOTS.T).reshape(n_vectors, -1)
        nearest_faces = np.argpartition(distance_to_face, self.probes, axis=1)[
            :, : self.probes
        ]
        return np.sort(
            np.column_stack(
                [cell_hashes, cell_hashes[:, None] + hash_offsets[nearest_faces]]
            ),
            axis=1,
        )


def _nearest_even_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer points with an even coordinate sum.

    If rounding gives an odd sum, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    errors = points - rounded
    rows = np.arange(len(points))
    max_error_columns = np.abs(errors).argmax(axis=1)
    rounded[rows, max_error_columns] += (
        rounded.sum(axis=1) % 2 * np.where(errors[rows, max_error_columns] >= 0, 1, -1)
    )
    return rounded
