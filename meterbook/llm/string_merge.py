"""Front coding and k-way merging of sorted runs of byte strings, using an LCP-aware loser tree.

The merge follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017). A string's
LCP is the length of its longest common prefix with the previous string in its run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from meterbook.llm.arrays import lengths_to_offsets

_BATCH_SIZE = 2**13
_EXHAUSTED = -1


def string_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return the length of each string."""
    return np.fromiter(map(len, strings), np.int64, len(strings))


def lcp_array(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's LCP with the previous string, or 0 for the first."""
    lengths = string_lengths(strings)
    lcps = np.zeros(len(strings), np.int64)
    width = int(lengths.max(initial=0)) + 1
    for start in range(1, len(strings), _BATCH_SIZE):
        byte_matrix = (
            np.array(strings[start - 1 : start + _BATCH_SIZE], f"S{width}")
            .view(np.uint8)
            .reshape(-1, width)
        )
        mismatches = byte_matrix[1:] != byte_matrix[:-1]
        mismatches[:, -1] = True
        lcps[start : start + _BATCH_SIZE] = mismatches.argmax(axis=1)
    return np.minimum(lcps, np.minimum(lengths, np.roll(lengths, 1)))


def front_encode(
    strings: Sequence[bytes], lcps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip each string's common prefix and return the lengths and concatenated bytes of the remaining tails."""
    tails = [string[lcp:] for string, lcp in zip(strings, lcps.tolist())]
    return string_lengths(tails).astype(np.uint16), np.frombuffer(
        b"".join(tails), np.uint8
    )


def front_decode(
    lcps: np.ndarray, tail_lengths: np.ndarray, tails: np.ndarray
) -> list[bytes]:
    """Reconstruct the strings encoded by :func:`front_encode`."""
    raw, offsets, string = (
        tails.tobytes(),
        lengths_to_offsets(tail_lengths).tolist(),
        b"",
    )
    return [
        string := string[:lcp] + raw[start:end]
        for lcp, start, end in zip(lcps.tolist(), offsets, offsets[1:])
    ]


def compare_from(first: bytes, second: bytes, known: int) -> tuple[bool, int]:
    """Return whether ``first`` sorts before ``second``, and their LCP, skipping a common prefix of ``known`` bytes."""
    first, second = first[known:], second[known:]
    size = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])
    return first < second, known + size - (diff_bits.bit_length() + 7) // 8


def merge_runs(
    strings: Sequence[bytes], lcps: Sequence[int], offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge the non-empty sorted runs delimited by ``offsets``. Return the sort order and the merged LCPs.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner. After
    the overall winner is emitted, the next string in its run moves up through exactly the nodes whose
    strings lost to that winner, so both LCPs in each comparison refer to the same smaller string. The string
    with the longer LCP sorts first. Bytes are compared only when the LCPs tie, starting after that prefix.
    """
    num_leaves = 1 << max(len(offsets) - 2, 0).bit_length()
    heads, ends = list(offsets[:-1]), offsets[1:]
    losers = [None] * num_leaves
    loser_lcps = [_EXHAUSTED] * num_leaves

    def sift_up(run: int, lcp: int) -> tuple[int, int]:
        node = (num_leaves + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                # During tree construction, store the first run to reach a node for later comparison.
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                other_wins, loser_lcps[node] = compare_from(
                    strings[heads[other_run]], strings[heads[run]], lcp
                )
                if other_wins:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    for leaf in range(num_leaves):
        run, lcp = sift_up(leaf, 0 if leaf < len(heads) else _EXHAUSTED)
    order, merged_lcps = [], []
    while lcp != _EXHAUSTED:
        order.append(heads[run])
        merged_lcps.append(lcp)
        heads[run] = next_index = heads[run] + 1
        run, lcp = sift_up(
            run, lcps[next_index] if next_index < ends[run] else _EXHAUSTED
        )
    return order, merged_lcps
