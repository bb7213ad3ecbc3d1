"""Geometry for the pigeonhole join: rotated blocks, k-d tree cells and a per-block range join.

Two unit vectors with cosine similarity at least t are within a squared distance of 2 - 2t. If
their coordinates are split into blocks, at least one block must be within its proportional share
of that distance.

Coordinates are integers: unit vectors are quantized to a fine grid and rotated by a Hadamard
matrix with random signs. Every task therefore computes identical block distances, and the
distance budget is widened by the maximum rounding error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

GRID = 2**15
LEAF_ROWS = 128


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class Subspaces:
    """Splits `width`-dimensional vectors into blocks for a cosine similarity threshold."""

    width: int
    block_dims: int
    threshold: float
    seed: int

    @property
    def blocks(self) -> int:
        """The number of blocks, after padding the width to a power of two."""
        return max(1, 2 ** math.ceil(math.log2(self.width)) // self.block_dims)

    @property
    def budget(self) -> float:
        """The squared distance threshold per block, in rotated grid units."""
        radius = GRID * math.sqrt(2 - 2 * self.threshold) + math.sqrt(self.width) + 1
        return self.block_dims * radius**2

    def coordinates(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the quantized, rotated vectors, indexed by block, row and coordinate."""
        rotated = np.rint(unit_vectors * GRID) @ self._rotation
        return np.ascontiguousarray(
            rotated.reshape(len(unit_vectors), self.blocks, -1).swapaxes(0, 1)
        )

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the point pairs in one block that are within the distance budget."""
        partial_sq_dist = left @ (-2 * right).T
        partial_sq_dist += np.einsum("ij,ij->i", right, right)
        return (
            partial_sq_dist
            <= (self.budget - np.einsum("ij,ij->i", left, left))[:, None]
        )

    def range_join(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all pairs within the distance budget, in chunks of (left rows, right rows, mask).

        The left side is bisected recursively, and each half keeps only the right rows that
        are within the budget of its bounding box.
        """
        if len(left) == 0 or len(right) == 0:
            return
        left_points = points[left]
        right_points = points[right]
        low = left_points.min(axis=0)
        high = left_points.max(axis=0)
        deltas = right_points - np.clip(right_points, low, high)
        right = right[np.einsum("ij,ij->i", deltas, deltas) <= self.budget]
        if len(left) <= LEAF_ROWS:
            yield left, right, self.close(left_points, points[right])
        else:
            for half in np.array_split(
                left[np.argsort(left_points[:, np.argmax(high - low)])], 2
            ):
                yield from self.range_join(points, half, right)

    @cached_property
    def _rotation(self) -> np.ndarray:
        common_bits = np.arange(self.width)[:, None] & np.arange(
            self.blocks * self.block_dims
        )
        signs = np.random.default_rng(self.seed).choice([-1.0, 1.0], (self.width, 1))
        return signs * (1.0 - 2.0 * (np.bitwise_count(common_bits) % 2))


def build_kd_tree(points: np.ndarray, depth: int) -> np.ndarray:
    """Return the split values of a balanced k-d tree, where node n has children 2n and 2n + 1."""
    splits, partitions = np.zeros(2**depth), [points]
    for level in range(depth):
        axis, children = level % points.shape[1], []
        for node, partition in enumerate(partitions, 2**level):
            splits[node] = np.median(partition[:, axis]) if len(partition) else 0
            above = partition[:, axis] > splits[node]
            children += [partition[~above], partition[above]]
        partitions = children
    return splits


def route_to_cells(
    points: np.ndarray, splits: np.ndarray, budget: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign points to cells so that each pair within `budget` is compared in exactly one cell.

    Returns (row, cell, whether the cell contains the point). For each pair of cells, one is
    chosen deterministically to run the comparison. A point is replicated only to the chosen
    cells that are within its distance budget.
    """
    rows = np.arange(len(points))
    nodes = np.ones(len(points), np.int64)
    sq_deltas = np.zeros_like(points)
    for level in range(len(splits).bit_length() - 1):
        axis = level % points.shape[1]
        split_deltas = points[rows, axis] - splits[nodes]
        nodes = 2 * nodes + (split_deltas > 0)
        sibling_sq_deltas = sq_deltas.copy()
        sibling_sq_deltas[:, axis] = split_deltas**2
        crosses_split = sibling_sq_deltas.sum(axis=1) <= budget
        rows = np.concatenate([rows, rows[crosses_split]])
        nodes = np.concatenate([nodes, nodes[crosses_split] ^ 1])
        sq_deltas = np.concatenate([sq_deltas, sibling_sq_deltas[crosses_split]])
    cells = nodes - len(splits)
    source_cells = cells[rows]
    is_assigned = (cells == source_cells) | (
        (cells > source_cells) ^ (np.bitwise_count(cells & source_cells) % 2 == 1)
    )
    return rows[is_assigned], cells[is_assigned], (cells == source_cells)[is_assigned]
