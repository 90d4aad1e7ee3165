"""Select the sparse set of suffixes that must be sorted to find every repeated byte window.

Each window gets an *anchor*: the position with the minimum n-gram hash among its first ``slack`` positions
(winnowing; Schleimer, Wilkerson and Aiken, 2003). The choice depends only on the window's bytes,
so identical windows have their anchor at the same offset, and the suffixes at those anchors share a
prefix of ``window - slack + 1`` bytes, called the *core*. Adjacent windows usually share an anchor, so
only about one position in ``slack / 2`` is sorted, without missing any repeats.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from meterbook.llm.arrays import run_offsets
from meterbook.llm.string_merge import lcp_array
from meterbook.llm.texts import TextBuffer

_WINDOWS_AT_ONCE = 2**16
_HASHED_BYTES = 8
_POSITION_MASK = np.uint64(2**20 - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Suffix(NamedTuple):
    """An anchor and the exact bytes its windows cover: ``right`` starts at the anchor and ``left`` precedes it."""

    right: bytes
    left: bytes
    core: int
    position: int

    def halves(self, window: int) -> Iterator[Suffix]:
        """Split the windows by their start's distance from the anchor into up to two suffixes with longer cores."""
        slack = window + 1 - self.core
        midpoint = slack // 2
        min_distance = window - len(self.right)
        if min_distance < midpoint:
            yield Suffix(
                self.right,
                self.left[max(len(self.left) - midpoint + 1, 0) :],
                window + 1 - midpoint,
                self.position,
            )
        if len(self.left) >= midpoint:
            right = (self.left[-midpoint:] + self.right)[:window]
            yield Suffix(
                right,
                self.left[:-midpoint],
                self.core + midpoint,
                self.position - midpoint,
            )


def core_length(window: int) -> int:
    """Return a core length long enough to make chance matches rare and short enough to keep anchors sparse."""
    return max(window // 6, min(window, _HASHED_BYTES))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def extract_anchored_suffixes(texts: TextBuffer, window: int) -> Iterator[list[Suffix]]:
    """Yield batches of suffixes that cover each window of the texts once. Positions are relative to the block."""
    raw, core_len = texts.raw, core_length(window)
    slack = window + 1 - core_len
    ngrams = np.ndarray(len(raw), "<u8", raw + bytes(_HASHED_BYTES), strides=(1,))
    # For cores shorter than eight bytes, the shifted multiplier also discards the bytes past the core.
    multiplier = _MULTIPLIER << np.uint64(8 * max(_HASHED_BYTES - core_len, 0))
    positions = np.arange(_WINDOWS_AT_ONCE + slack, dtype=np.uint64)
    for batch_start in range(0, len(raw) - window + 1, _WINDOWS_AT_ONCE):
        batch_size = min(_WINDOWS_AT_ONCE, len(raw) - window + 1 - batch_start)
        hashes = ngrams[batch_start : batch_start + batch_size + slack - 1] * multiplier
        hashes &= ~_POSITION_MASK
        hashes |= positions[: len(hashes)]
        min_hashes = _sliding_min(hashes, slack)
        # Also split runs where windows start or stop crossing a text boundary.
        text_bounds = (
            np.concatenate([texts.offsets, texts.offsets - window + 1]) - batch_start
        )
        run_bounds = np.union1d(
            run_offsets(min_hashes),
            text_bounds[(text_bounds > 0) & (text_bounds < batch_size)],
        )
        anchors = (min_hashes[run_bounds[:-1]] & _POSITION_MASK).astype(
            np.int64
        ) + batch_start
        starts = run_bounds[:-1] + batch_start
        ends = run_bounds[1:] + batch_start + window - 1
        within_text = (
            ends <= texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
        )
        spans = zip(
            starts[within_text].tolist(),
            anchors[within_text].tolist(),
            ends[within_text].tolist(),
        )
        yield [
            Suffix(raw[anchor:end], raw[start:anchor], core_len, anchor)
            for start, anchor, end in spans
        ]


def split_hot_suffixes(
    suffixes: list[Suffix], window: int, is_hot: Callable[[bytes], bool]
) -> list[Suffix]:
    """Split suffixes until no core is a hot key. Identical windows still map to the same core."""
    result = []
    while suffixes:
        hot_suffixes = []
        for suffix in suffixes:
            (hot_suffixes if is_hot(suffix.right[: suffix.core]) else result).append(
                suffix
            )
        suffixes = [half for suffix in hot_suffixes for half in suffix.halves(window)]
    return result


def find_hot_cores(
    sample: list[Suffix], window: int, min_count: int
) -> frozenset[bytes]:
    """Return the cores shared by at least ``min_count`` distinct sampled suffixes, at every split depth."""
    hot_cores: set[bytes] = set()
    pending = {suffix._replace(position=0) for suffix in sample}
    while pending:
        counts = Counter(
            suffix.right[: suffix.core] for suffix in pending if suffix.core < window
        )
        hot_cores |= {core for core, count in counts.items() if count >= min_count}
        hot_suffixes = (
            suffix for suffix in pending if suffix.right[: suffix.core] in hot_cores
        )
        pending = {
            half._replace(position=0)
            for suffix in hot_suffixes
            for half in suffix.halves(window)
        }
    return frozenset(hot_cores)


def find_repeat_extents(
    lefts: Sequence[bytes], lcps: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of sorted suffixes with repeated windows, and the extents left and right of each anchor.

    The window starting ``left_len`` bytes before an anchor is repeated if another suffix matches
    ``left_len`` bytes to the left and the remaining bytes to the right. Both checks use longest common
    prefix (LCP) arrays: one for the sorted suffixes and one for their reversed, sorted left contexts.
    """
    shares_core = lcps >= core_length(window)
    members = np.flatnonzero(shares_core | np.roll(shares_core, -1))
    group_ids = np.cumsum(~shares_core[members]).tolist()
    reversed_lefts = [lefts[member][::-1] for member in members.tolist()]
    order = np.array(
        sorted(range(len(members)), key=lambda i: (group_ids[i], reversed_lefts[i])),
        np.int64,
    )
    right_lcps = lcps[members]
    left_lcps = lcp_array([reversed_lefts[i] for i in order.tolist()])
    max_right_lcps = np.maximum(right_lcps, np.roll(right_lcps, -1))[order]
    max_left_lcps = np.maximum(left_lcps, np.roll(left_lcps, -1))
    left_extents = np.full(len(members), -1)
    right_extents = np.zeros(len(members), np.int64)
    for left_len in range(window + 1 - core_length(window)):
        if len(
            candidates := np.flatnonzero(
                (max_left_lcps >= left_len) & (max_right_lcps >= window - left_len)
            )
        ):
            right_class = np.cumsum(right_lcps < window - left_len)
            left_class = np.cumsum(left_lcps < left_len)
            window_keys = pd.Index(
                right_class[order[candidates]] * (len(members) + 1)
                + left_class[candidates]
            )
            repeated = order[candidates[window_keys.duplicated(keep=False)]]
            left_extents[repeated], right_extents[repeated] = left_len, np.maximum(
                right_extents[repeated], window - left_len
            )
    has_repeat = left_extents >= 0
    return members[has_repeat], left_extents[has_repeat], right_extents[has_repeat]
