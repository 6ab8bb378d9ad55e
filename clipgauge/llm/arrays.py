"""NumPy building blocks for the work inside tasks."""

from collections.abc import Iterator

import numpy as np

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of integers."""
    mixed = left.astype(np.uint64, copy=False) * _GOLDEN_GAMMA + right.astype(
        np.uint64, copy=False
    )
    mixed = (mixed ^ (mixed >> 30)) * _FIRST_MULTIPLIER
    mixed = (mixed ^ (mixed >> 27)) * _SECOND_MULTIPLIER
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give owner ``i`` its ``counts[i]`` items: every item's owner, and its place there from 0."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - sizes_to_offsets(counts)[owners]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a row of items into slices whose sizes add up to at most ``limit``. A larger item stands alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
