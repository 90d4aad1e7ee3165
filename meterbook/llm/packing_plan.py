"""Plan sequence packing from a length histogram alone, so that the cost does not grow with corpus size.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate
all patterns that fill a sequence exactly with up to three pieces, fit their repeat counts by
non-negative least squares, and round. Remaining pieces are packed by best-fit decreasing.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from typing import NamedTuple

import numpy as np

_ROUNDS = 40
_STEPS_PER_ROUND = 150


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences; ``runs`` lists its pieces as ``(length, repeats)`` pairs."""

    runs: tuple[tuple[int, int], ...]
    count: int


def find_exact_patterns(capacity: int, is_present: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that sum to ``capacity``; 0 marks an unused slot."""
    is_usable = np.append(True, is_present[1:])
    lengths = np.flatnonzero(is_usable)
    triples = []
    for shortest in lengths[lengths <= capacity // 3]:
        middle = lengths[(lengths >= shortest) & (2 * lengths <= capacity - shortest)]
        middle = middle[is_usable[capacity - shortest - middle]]
        triples.append(
            np.column_stack(
                [capacity - shortest - middle, middle, np.full(len(middle), shortest)]
            )
        )
    return np.concatenate(triples)


def _count_pieces_used(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, num_bins) for lengths in patterns.T)


def _run_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, scaling each pattern's step by how many others share its lengths."""
    first, second, third = np.ascontiguousarray(patterns.T)
    weighted_usage = weights * _count_pieces_used(
        patterns, np.ones(len(patterns)), len(histogram)
    )
    step_sizes = 1 / (
        weighted_usage[first] + weighted_usage[second] + weighted_usage[third]
    )
    lookahead = repeats
    for step in range(_STEPS_PER_ROUND):
        residuals = weights * (
            histogram - _count_pieces_used(patterns, lookahead, len(histogram))
        )
        updated = np.maximum(
            lookahead
            + step_sizes * (residuals[first] + residuals[second] + residuals[third]),
            0.0,
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares, weighted by length.

    Uses a working-set method that starts from the patterns with one or two pieces. Each round adds
    the pattern with the steepest descent for each longest-piece length. The solution is sparse,
    so rounding error is small.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    repeats = np.zeros(len(patterns))
    working_set = patterns[:, 2] == 0
    for _ in range(_ROUNDS):
        repeats[working_set] = _run_gradient_descent(
            patterns[working_set], repeats[working_set], histogram, weights
        )
        residuals = weights * (
            histogram - _count_pieces_used(patterns, repeats, len(histogram))
        )
        working_set = repeats > 0
        slopes = np.where(working_set, 0.0, residuals[patterns].sum(axis=1))
        max_slopes = np.full(len(histogram), 0.01)
        np.maximum.at(max_slopes, patterns[:, 0], slopes)
        is_selected = slopes >= max_slopes[patterns[:, 0]]
        if not is_selected.any():
            break
        working_set |= is_selected
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[PackingPattern]] = defaultdict(
        list, {capacity: [PackingPattern((), int(histogram.sum()))]}
    )
    free_space_keys = [capacity]
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = free_space_keys[bisect.bisect_left(free_space_keys, length)]
            runs, count = by_free_space[free_space].pop()
            repeats = min(free_space // length, remaining)
            num_filled = min(count, remaining // repeats)
            remaining -= num_filled * repeats
            if count > num_filled:
                by_free_space[free_space].append(
                    PackingPattern(runs, count - num_filled)
                )
            if not by_free_space[free_space]:
                free_space_keys.remove(free_space)
            free_space -= repeats * length
            if not by_free_space[free_space]:
                bisect.insort(free_space_keys, free_space)
            by_free_space[free_space].append(
                PackingPattern((*runs, (length, repeats)), num_filled)
            )
    return [
        pattern
        for free_space in free_space_keys
        for pattern in by_free_space[free_space]
        if pattern.runs
    ]


def _complete_plan(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> list[PackingPattern]:
    remaining, plan = histogram.copy(), []
    for index in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]:
        lengths, repeats = np.unique(
            patterns[index][patterns[index] > 0], return_counts=True
        )
        # A rounded count may require more pieces than remain.
        if count := int(min(counts[index], (remaining[lengths] // repeats).min())):
            remaining[lengths] -= count * repeats
            plan.append(
                PackingPattern(
                    tuple(zip(lengths.tolist(), repeats.tolist()))[::-1], count
                )
            )
    return plan + best_fit_decreasing(remaining)


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that hold exactly ``histogram[n]`` pieces of each length ``n``; the last index is the capacity.

    Tries both rounding and flooring the fitted repeat counts, and returns the plan with fewer sequences.
    """
    patterns = find_exact_patterns(len(histogram) - 1, histogram > 0)
    repeats = fit_repeats(patterns, histogram)
    plans = (
        _complete_plan(patterns, round_fn(repeats), histogram)
        for round_fn in (np.rint, np.floor)
    )
    return min(plans, key=lambda plan: sum(pattern.count for pattern in plan))
