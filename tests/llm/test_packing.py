"""Test token ids against the reference tokenizer, packing plans against their histograms, and packing round trips."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterbook.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from meterbook.llm.packing_plan import best_fit_decreasing, plan_packing
from meterbook.llm.texts import TextBuffer
from meterbook.llm.tokenizing import CachingEncoder, read_tokenizer
from tests.llm.corpora import documents, make_edge_case_documents, prose

FRAGMENTS = [
    "a",
    "the",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "'s",
    "'",
    "7",
    ".",
    "é",
    "🙂",
    "\u00a0",
    "\u2003",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module", params=[100_000, 5], ids=["roomy cache", "full cache"])
def encoder(request):
    return CachingEncoder(read_tokenizer(), max_words=request.param)


def count_sequences(plan):
    return sum(pattern.count for pattern in plan)


def sequence_count_lower_bound(lengths, capacity):
    """Return the Martello-Toth lower bound: one sequence per long piece, plus enough for the overflow of short pieces."""
    long_lengths = lengths[lengths > capacity / 2]
    short_lengths = lengths[lengths <= capacity / 2]
    overflows = (
        short_lengths[short_lengths >= k].sum()
        - (capacity - long_lengths[long_lengths <= capacity - k]).sum()
        for k in range(capacity // 2 + 1)
    )
    return len(long_lengths) + max(0, math.ceil(max(overflows) / capacity))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(TextBuffer.of(texts))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=20))
def test_plan_packs_each_piece_once_within_capacity(counts):
    histogram = np.array([0, *counts])
    packed_counts = np.zeros(len(counts) + 1, int)
    for runs, count in plan_packing(histogram):
        assert 0 < sum(length * repeats for length, repeats in runs) <= len(counts)
        for length, repeats in runs:
            packed_counts[length] += repeats * count
    assert packed_counts.tolist() == histogram.tolist()


def test_plan_finds_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert (
        count_sequences(plan_packing(histogram)),
        count_sequences(best_fit_decreasing(histogram)),
    ) == (600, 700)


def test_packs_a_billion_pieces_with_negligible_padding():
    lengths = np.random.default_rng(1).lognormal(6.3, 1.0, 10**6).astype(int) % 1024 + 1
    histogram = 1000 * np.bincount(lengths, minlength=1025)
    assert (
        count_sequences(plan_packing(histogram)) < 1.002 * 1000 * lengths.sum() / 1024
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = (
        [(i, prose(i, i)) for i in range(120)]
        + make_edge_case_documents()
        + [(500, " a" * 63), (501, " a" * 64)]
    )
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), capacity=64), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        expected.update(
            (doc_id, piece, max(end - 64, 0), *ids[max(end - 64, 0) : end])
            for piece, end in enumerate(ends)
        )
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    )
    assert actual == expected
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) == sequence_count_lower_bound(
        np.array([len(piece) - 3 for piece in expected.elements()]), 64
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            capacity=8,
        )
