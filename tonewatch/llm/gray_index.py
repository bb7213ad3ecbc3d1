"""A hierarchical index over 64-bit fingerprints in Gray order, for Hamming range search.

Neighbours in Gray order tend to share many bits. Each tree node stores the bits common to all
fingerprints in its subtree, excluding those already stored by its ancestors. A search accumulates
the Hamming distance as it descends, and prunes a subtree once the distance exceeds the limit.
Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce" (EDBT 2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ALL_BITS = np.uint64(2**64 - 1)
FAN_OUT = 4
MAX_FRONTIER = 50_000


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned fingerprint in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ fingerprints >> np.uint64(shift)
    return fingerprints


def shared_bits(
    masks: np.ndarray, patterns: np.ndarray, group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask and pattern of the bits common to each group of consecutive entries."""
    starts = np.arange(0, len(masks), group_size)
    ones = np.bitwise_and.reduceat(masks & patterns, starts)
    zeros = np.bitwise_and.reduceat(masks & ~patterns, starts)
    return ones | zeros, ones


class GrayIndex:
    """A tree over leaves in Gray order. A leaf is a fingerprint, or a masked group of them."""

    def __init__(self, masks: np.ndarray, patterns: np.ndarray, max_ranks: np.ndarray):
        """Build the tree bottom-up. `max_ranks` holds the highest Gray rank within each leaf."""
        self._levels = []
        while len(masks) > 1:
            parent_masks, parent_patterns = shared_bits(masks, patterns, FAN_OUT)
            residual_masks = masks & ~np.repeat(parent_masks, FAN_OUT)[: len(masks)]
            self._add_level(residual_masks, patterns, max_ranks)
            max_ranks = self._levels[0][2].max(axis=1)
            masks, patterns = parent_masks, parent_patterns
        self._add_level(masks, patterns, max_ranks)

    @classmethod
    def of_fingerprints(cls, fingerprints: np.ndarray) -> GrayIndex:
        """Build an index from unsigned fingerprints already sorted by Gray rank."""
        return cls(
            np.full(len(fingerprints), ALL_BITS), fingerprints, gray_rank(fingerprints)
        )

    def later_matches(
        self, probes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, leaf) indices for leaves within `max_distance` of a probe.

        Only leaves that end after the probe in Gray order are searched, so each pair of
        fingerprints is found once.
        """
        ranks = gray_rank(probes)
        all_indices = np.arange(len(probes))
        stack = [
            (
                0,
                all_indices,
                np.zeros_like(all_indices),
                np.zeros(len(probes), np.uint8),
            )
        ]
        while stack:
            depth, *frontier = stack.pop()
            probe_idx, nodes, distances = frontier
            if len(probe_idx) > MAX_FRONTIER:
                for half in zip(*(np.array_split(column, 2) for column in frontier)):
                    stack.append((depth, *half))
            elif depth == len(self._levels):
                yield probe_idx, nodes
            elif len(probe_idx):
                masks, patterns, max_ranks = (
                    rows.take(nodes, 0) for rows in self._levels[depth]
                )
                distances = distances[:, None] + np.bitwise_count(
                    (probes[probe_idx, None] ^ patterns) & masks
                )
                row, child = np.nonzero(
                    (distances <= max_distance) & (max_ranks > ranks[probe_idx, None])
                )
                children = nodes[row] * FAN_OUT + child
                stack.append(
                    (depth + 1, probe_idx[row], children, distances[row, child])
                )

    def _add_level(self, *columns: np.ndarray) -> None:
        """Prepend a level with one row per sibling group. Padding has rank 0, so never matches."""
        padded = (np.pad(column, (0, -len(column) % FAN_OUT)) for column in columns)
        self._levels.insert(0, [column.reshape(-1, FAN_OUT) for column in padded])
