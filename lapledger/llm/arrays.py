"""NumPy helpers for ragged arrays: many short segments stored contiguously, as in an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every segment."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive batch slices, each exceeding ``target_size`` by at most the size of its last item."""
    if len(sizes):
        split_indices = (
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1
        )
        for start, stop in pairwise([0, *split_indices.tolist(), len(sizes)]):
            yield slice(start, stop)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    start_mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=start_mask[1:])
    return start_mask


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted unique values, their counts, and the new segment offsets."""
    sorted_values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        sorted_values[start:stop].sort()
    start_mask = is_run_start(sorted_values)
    start_mask[offsets[offsets < len(sorted_values)]] = True
    run_starts = np.flatnonzero(start_mask)
    return (
        sorted_values[run_starts],
        np.diff(run_starts, append=len(sorted_values)),
        np.searchsorted(run_starts, offsets),
    )


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, a bijection with full avalanche."""
    hashed = values ^ (values >> 30)
    hashed *= _HASH_MULTIPLIERS[0]
    hashed ^= hashed >> 27
    hashed *= _HASH_MULTIPLIERS[1]
    hashed ^= hashed >> 31
    return hashed
