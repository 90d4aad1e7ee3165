"""A suffix array over a shard's word ids, with vectorized search for all suffixes of a query."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterbook.llm.arrays import lengths_to_offsets, run_offsets

# For each pattern, the [low, high) suffix array bounds of the suffixes that start with it.
Intervals = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SuffixArray:
    """Suffix start positions in sorted order, the rank of each position, and the first rank of each symbol."""

    starts: np.ndarray
    ranks: np.ndarray
    symbol_ranks: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> SuffixArray:
        """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

        The last symbol must be a unique sentinel.
        """
        starts = np.arange(len(symbols))
        ranks = np.empty(len(symbols), np.int64)
        tied = np.arange(len(symbols))
        keys = symbols
        depth = 1
        while len(tied):
            order = np.argsort(keys)
            sorted_starts = starts[tied] = starts[tied[order]]
            offsets = run_offsets(keys[order])
            sizes = np.diff(offsets)
            ranks[sorted_starts] = np.repeat(tied[offsets[:-1]], sizes)
            still_tied = np.repeat(sizes > 1, sizes)
            tied = tied[still_tied]
            sorted_starts = sorted_starts[still_tied]
            keys = ranks[sorted_starts] * len(symbols) + ranks[sorted_starts + depth]
            depth = 2 * depth
        return cls(starts, ranks, lengths_to_offsets(np.bincount(symbols)))

    def _first_followed_by(
        self, intervals: Intervals, skip: np.ndarray, min_rank: np.ndarray
    ) -> np.ndarray:
        """Binary search each interval for the first suffix whose tail after ``skip`` symbols has rank >= ``min_rank``."""
        low = intervals[0].copy()
        high = intervals[1].copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.ranks[self.starts[mid] + skip[active]] < min_rank[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low

    def concatenate(
        self, left: Intervals, left_lengths: np.ndarray, right: Intervals
    ) -> Intervals:
        """Return the interval of each ``left`` pattern, of ``left_lengths`` symbols, followed by its ``right`` pattern."""
        low = self._first_followed_by(left, left_lengths, right[0])
        return low, self._first_followed_by((low, left[1]), left_lengths, right[1])


class QuerySearch:
    """Matches every suffix of a query against a suffix array, in a logarithmic number of binary searches.

    Intervals are precomputed for all query substrings of 1, 2, 4, ... symbols, each from its two halves.
    These are then combined into matches of any length (binary lifting). Negative symbols never match.
    """

    def __init__(self, index: SuffixArray, query: np.ndarray) -> None:
        self._index, self._levels = index, []
        in_vocabulary = query >= 0
        low = index.symbol_ranks[query * in_vocabulary]
        high = index.symbol_ranks[(query + 1) * in_vocabulary]
        while (has_match := low < high).any():
            width = 2 ** len(self._levels)
            self._levels.append((low, high))
            candidates = np.flatnonzero(has_match[:-width] & has_match[width:])
            halves = (low[candidates], high[candidates]), (
                low[candidates + width],
                high[candidates + width],
            )
            low = np.zeros_like(low)
            high = np.zeros_like(high)
            low[candidates], high[candidates] = index.concatenate(
                halves[0], np.full(len(candidates), width), halves[1]
            )

    def longest(
        self, positions: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, Intervals]:
        """Return the length and interval of the longest match at each query position, up to ``max_lengths`` symbols."""
        lengths = np.zeros(len(positions), np.int64)
        low = np.zeros(len(positions), np.int64)
        high = np.full(len(positions), len(self._index.starts))
        for level, (next_low, next_high) in reversed(list(enumerate(self._levels))):
            candidates = np.flatnonzero(lengths + 2**level <= max_lengths)
            match_ends = positions[candidates] + lengths[candidates]
            has_match = next_low[match_ends] < next_high[match_ends]
            candidates = candidates[has_match]
            match_ends = match_ends[has_match]
            extended = self._index.concatenate(
                (low[candidates], high[candidates]),
                lengths[candidates],
                (next_low[match_ends], next_high[match_ends]),
            )
            can_extend = extended[0] < extended[1]
            low[candidates[can_extend]], high[candidates[can_extend]] = (
                extended[0][can_extend],
                extended[1][can_extend],
            )
            lengths[candidates[can_extend]] += 2**level
        return lengths, (low, high)
