"""Tests for the loser-tree merge and substring deduplication against brute-force reference implementations."""

import itertools
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm import string_merge
from meterbook.llm.sparse_suffixes import (
    extract_anchored_suffixes,
    find_hot_cores,
    split_hot_suffixes,
)
from meterbook.llm.string_merge import front_decode, front_encode, lcp_array, merge_runs
from meterbook.llm.substring_dedup import remove_repeated_passages
from meterbook.llm.texts import TextBuffer
from tests.llm.corpora import documents, make_edge_case_documents, prose

SORTED_RUNS = st.lists(
    st.lists(st.text("ab\x00", max_size=6).map(str.encode), min_size=1).map(sorted),
    min_size=1,
    max_size=9,
)


def merge_string_runs(runs):
    strings = [string for run in runs for string in run]
    lcps = [lcp for run in runs for lcp in lcp_array(run).tolist()]
    order, lcps = merge_runs(strings, lcps, [0, *itertools.accumulate(map(len, runs))])
    return [strings[i] for i in order], lcps


def reference_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = [False] * len(text)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removed[i : i + window] = [True] * window
        n_spans = sum(is_removed for is_removed, _ in itertools.groupby(removed))
        yield doc_id, len(text), n_spans, bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )


def make_overlapping_texts(window):
    """Yield synthetic texts sharing substrings around the window length, plus some with internal repeats."""
    rng = random.Random(window)
    source = prose(window, window + 20)
    for seed in range(150):
        start = rng.randrange(len(source) // 2)
        shared = source[start : start + rng.randint(window // 2, window + 8)]
        yield prose(seed, rng.randint(0, 30)) + shared + prose(
            -seed - 1000, rng.randint(0, 30)
        )
    yield from (
        "a" * window,
        "b" * (window + 1),
        "xyz" * window,
        "q" * (window - 1),
        "q" * (window - 1),
    )
    yield from ("".join(rng.choices("01", k=300)) for _ in range(10))


@settings(deadline=None, database=None)
@given(SORTED_RUNS)
def test_merge_returns_sorted_strings_with_lcps_and_front_coding_round_trips(runs):
    strings, lcps = merge_string_runs(runs)
    assert strings == sorted(string for run in runs for string in run)
    assert lcps == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(strings, strings[1:])),
    ]
    assert (
        front_decode(lcp_array(strings), *front_encode(strings, lcp_array(strings)))
        == strings
    )


def test_merge_comparisons_skip_known_common_prefix(monkeypatch):
    offsets, compare = [], string_merge.compare_from
    monkeypatch.setattr(
        string_merge,
        "compare_from",
        lambda *args: offsets.append(args[2]) or compare(*args),
    )
    merge_string_runs(
        [[b"p" * 100 + b"%03d" % i for i in range(start, 400, 4)] for start in range(4)]
    )
    assert [offset for offset in offsets if offset < 100] == [0, 0, 0]


def test_splitting_hot_suffixes_reduces_skew_and_preserves_all_windows():
    shared_line = prose(0, 20)
    texts = TextBuffer.of(
        [
            prose(seed, 40) + shared_line + prose(seed + 999, 40)
            for seed in range(1, 300)
        ]
    )
    suffixes = [
        suffix for batch in extract_anchored_suffixes(texts, 200) for suffix in batch
    ]
    rebalanced = split_hot_suffixes(
        suffixes, 200, find_hot_cores(suffixes, 200, 20).__contains__
    )
    max_before, max_after = (
        max(Counter(suffix.right[: suffix.core] for suffix in group).values())
        for group in (suffixes, rebalanced)
    )
    assert max_before > 100 and max_after < 20
    starts = [
        start
        for right, left, _, pos in rebalanced
        for start in range(pos - len(left), pos + len(right) - 199)
    ]
    assert sorted(starts) == [
        pos
        for start, end in itertools.pairwise(texts.offsets)
        for pos in range(start, end - 199)
    ]


@pytest.mark.parametrize("window", [5, 20, 200])
def test_removes_exactly_the_bytes_in_duplicate_windows(spark, window):
    rows = [*enumerate(make_overlapping_texts(window)), *make_edge_case_documents()]
    random.Random(1).shuffle(rows)
    result = remove_repeated_passages(
        documents(spark, rows, partitions=5), window=window
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, len(row.removed_spans), bytes(row.kept))
        for row in result
    )
    assert actual == Counter(reference_dedup(rows, window))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
