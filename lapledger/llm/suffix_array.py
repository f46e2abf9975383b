"""Suffix array over a single corpus shard, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lapledger.llm.arrays import is_run_start

SENTINEL = 0


class PrefixMatches(NamedTuple):
    """The patterns whose first ``length`` words match, each with its suffix array range ``[low, high)``."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Suffix start positions in a sequence of positive word ids, sorted lexicographically by suffix.

    ``SENTINEL`` terminates a suffix, and the sequence must end with one. Sorting uses prefix doubling,
    where each pass re-sorts only tied suffixes. Ties beyond ``depth`` words may remain unresolved.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids = ids
        self.order = np.flatnonzero(ids)
        rank = np.where(ids == SENTINEL, -1 - np.arange(len(ids)), ids)
        tied = np.arange(len(self.order))
        prefix_length = 1
        while len(tied) and prefix_length <= depth:
            positions = self.order[tied]
            keys = (rank[positions] << 32) + rank[positions + prefix_length]
            sort_indices = np.argsort(keys)
            self.order[tied] = positions = positions[sort_indices]
            is_group_start = is_run_start(keys[sort_indices])
            rank[positions] = np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            prefix_length *= 2

    def search(
        self, query_ids: np.ndarray, starts: np.ndarray
    ) -> Iterator[PrefixMatches]:
        """Yield prefix matches for the patterns at ``starts`` in ``query_ids``, adding one word at a time until none match.

        A negative id terminates a pattern.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            target_ids = query_ids[starts + length]
            low = self._first_at_least(target_ids, length, low, high)
            high = self._first_at_least(target_ids + 1, length, low, high)
            has_match = low < high
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            length = length + 1
            yield PrefixMatches(length, starts, low, high)

    def _first_at_least(
        self, target_ids: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the lower bound of its target, comparing the word at ``offset`` in each suffix."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.ids[self.order[middle] + offset] < target_ids[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low
