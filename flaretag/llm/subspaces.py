"""Split rotated vectors into low-dimensional blocks, and partition each block into cells for a range join.

Unit vectors with cosine similarity of at least ``c`` are within a squared distance of ``2 - 2c``, which rotation
preserves. By the pigeonhole principle, at least one of the equal-width blocks is within its share of that distance.

Rotated vectors are quantized to one byte per coordinate. The per-block distance budget allows for the rounding
error, and clipping can only reduce distances. Squared distances between codes are integers, so they are identical
across tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from flaretag.functions import arrays

# Up to this width, float32 represents every squared distance between codes exactly.
MAX_BLOCK_WIDTH = 256

# Quantized value of an average-magnitude coordinate, chosen so that only outliers four times as large are clipped.
_AVERAGE_CODE = 32
_MAX_CODE = 127
_ROTATION_ROUNDS = 3


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, scaled by powers of two to avoid overflow when squared, and their L2 norms."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.sqrt(np.vecdot(vectors, vectors))


@dataclass(frozen=True)
class Subspaces:
    """A split into ``count`` blocks of ``width`` coordinates, each with the same squared-distance ``budget``."""

    count: int
    width: int
    budget: int

    @classmethod
    def of(cls, dimensions: int, block_dimensions: int, min_cosine: float) -> Subspaces:
        count = math.ceil(dimensions / block_dimensions)
        width = math.ceil(dimensions / count)
        coordinate_tolerance = math.sqrt(2 - 2 * min_cosine) * _AVERAGE_CODE + 1
        return cls(count, width, math.floor(width * coordinate_tolerance**2) + 1)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize nonzero vectors to int8 codes.

        The rotation alternates random sign flips with Hartley transforms.
        """
        padded_dim, (scaled, norms) = self.count * self.width, rescale_vectors(vectors)
        rotated = np.pad(
            scaled / norms[:, None], ((0, 0), (0, padded_dim - vectors.shape[1]))
        )
        for signs in (
            arrays.random_bits(
                np.arange(_ROTATION_ROUNDS)[:, None], np.arange(padded_dim)
            )
            >> 63
        ):
            spectrum = np.fft.fft(np.where(signs, -rotated, rotated), norm="ortho")
            rotated = spectrum.real - spectrum.imag
        return (
            np.rint(rotated * (_AVERAGE_CODE * math.sqrt(padded_dim)))
            .clip(-_MAX_CODE, _MAX_CODE)
            .astype(np.int8)
        )

    def block(self, codes: np.ndarray, block_idx: int) -> np.ndarray:
        """Return the columns of ``codes`` that belong to the given block."""
        return codes[:, block_idx * self.width : (block_idx + 1) * self.width]


class RangeMatcher:
    """Finds the point pairs in a block that are within the squared-distance budget, using one matrix product."""

    def __init__(self, points: np.ndarray, budget: int):
        points, ones = points.astype(np.float32), np.ones(len(points), np.float32)
        sq_norms = np.vecdot(points, points)
        self._left = np.column_stack([points, sq_norms, ones])
        self._right = np.column_stack([-2 * points, ones, sq_norms])
        self._budget = budget

    def close(
        self, rows: np.ndarray | slice, columns: np.ndarray | slice
    ) -> np.ndarray:
        """Return a boolean matrix marking which pairs of the selected points are within the budget."""
        return self._left[rows] @ self._right[columns].T <= self._budget


class KdTreeCells:
    """The leaf cells of a k-d tree over one block: axis-aligned boxes split at the medians of a sample."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.count = 1 << depth
        self._depth = depth
        self._width = sample.shape[1]
        self._low = np.full((2 * self.count, self._width), -_MAX_CODE, np.int16)
        self._high, node_points = -self._low, {1: sample}
        for node in range(1, self.count):
            axis = (node.bit_length() - 1) % self._width
            points = node_points.pop(node)
            split = (
                math.floor(np.median(points[:, axis]))
                if len(points)
                else self._high[node, axis]
            )
            left, right = 2 * node, 2 * node + 1
            self._low[[left, right]], self._high[[left, right]] = (
                self._low[node],
                self._high[node],
            )
            self._high[left, axis], self._low[right, axis] = split, split + 1
            node_points[left], node_points[right] = (
                points[points[:, axis] <= split],
                points[points[:, axis] > split],
            )

    def route(
        self, points: np.ndarray, budget: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to cells, returning arrays of (point index, cell, whether it is the point's home cell).

        Each point goes to the home cell that contains it and is replicated to cells within the budget. Between
        any two cells, replication runs in only one direction, so every close pair is compared exactly once.
        """
        rows, nodes, sq_distances = (
            np.arange(len(points)),
            np.ones(len(points), int),
            np.zeros(len(points), int),
        )
        for level in range(self._depth):
            axis = level % self._width
            off_axis_sq_distances = (
                sq_distances - self._gaps(nodes, axis, points[rows, axis]) ** 2
            )
            rows, nodes = rows.repeat(2), (2 * nodes[:, None] + [0, 1]).ravel()
            sq_distances = (
                off_axis_sq_distances.repeat(2)
                + self._gaps(nodes, axis, points[rows, axis]) ** 2
            )
            rows, nodes, sq_distances = (
                column[sq_distances <= budget] for column in (rows, nodes, sq_distances)
            )
        cells = nodes - self.count
        is_home = sq_distances == 0
        home_cells = cells[is_home][rows]
        should_route = is_home | (
            (cells > home_cells) == ((cells + home_cells) % 2 == 0)
        )
        return rows[should_route], cells[should_route], is_home[should_route]

    def _gaps(self, nodes: np.ndarray, axis: int, values: np.ndarray) -> np.ndarray:
        return (
            np.maximum(
                self._low[nodes, axis] - values, values - self._high[nodes, axis]
            )
            .clip(0)
            .astype(int)
        )
