"""Suffix array construction and repeated sequence detection over streams of token ids."""

from __future__ import annotations

import numpy as np

from tonewatch.llm.batches import changes


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using prefix doubling.

    Each round doubles the prefix length and sorts only the suffixes that are still tied.
    """
    suffixes = np.arange(len(tokens))
    tied = np.arange(len(tokens))
    ranks = np.zeros(len(tokens) + 1, np.int64)
    keys = tokens
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied][sort_order]
        is_group_start = changes(keys[sort_order])
        ranks[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = (
            ranks[starts] << 32 | ranks[np.minimum(starts + prefix_length, len(tokens))]
        )
        prefix_length *= 2
    return suffixes


def find_repeated_runs(
    tokens: np.ndarray, page_ends: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return (start offsets, run ids) for the runs of `length` tokens that occur more than once.

    `page_ends` holds the end offset of each token's page, which no run may cross. Suffixes that
    start with the same run are adjacent in the suffix array. A longer repeat appears as a chain
    of overlapping runs.
    """
    suffixes = suffix_array(tokens)
    suffixes = suffixes[suffixes + length <= page_ends[suffixes]]
    matches = np.arange(max(0, len(suffixes) - 1))
    for i in range(length):
        matches = matches[
            tokens[suffixes[matches] + i] == tokens[suffixes[matches + 1] + i]
        ]
    matches_previous, is_repeated = np.zeros((2, len(suffixes)), bool)
    matches_previous[matches + 1] = is_repeated[matches] = True
    is_repeated |= matches_previous
    return suffixes[is_repeated], np.cumsum(~matches_previous[is_repeated]) - 1


def build_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask over `size` tokens that marks a run of `length` tokens at each of `starts`."""
    deltas = np.zeros(size + 1, np.int64)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1]) > 0
