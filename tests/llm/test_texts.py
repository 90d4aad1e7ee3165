"""Tests for text buffers and blocks, array serialization and sampling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterbook.llm.sampling import sample_within_budget
from meterbook.llm.tasks import serialize_arrays, unpack
from meterbook.llm.texts import TextBuffer, blocks


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("abé \n\t\x00", max_size=12), max_size=6))
def test_word_splitting_matches_bytes_split(texts):
    words = TextBuffer.of(texts).split()
    codes, vocabulary = words.encode()
    actual = [
        vocabulary.take(codes[start:end]).to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [(text or "").encode().split() for text in texts]


def test_blocks_keep_texts_intact_and_only_single_texts_exceed_size_limit():
    text_blocks = blocks(pa.array(["aaa", None, "bb", "c" * 50, "d"]), block_bytes=8)
    assert [list(texts) for _, texts in text_blocks] == [
        [b"aaa", b"", b"bb"],
        [b"c" * 50],
        [b"d"],
    ]


def test_array_serialization_round_trips():
    arrays = [
        np.array([1, 2**63], np.uint64),
        np.zeros(0, np.int16),
        np.array([0.5, -1.0]),
        np.arange(20)[::2],
    ]
    for expected, actual in zip(arrays, unpack(serialize_arrays(*arrays)), strict=True):
        assert actual.dtype == expected.dtype and actual.tolist() == expected.tolist()


def test_sample_respects_budget_includes_rare_classes_and_ignores_partitioning(spark):
    input_df = spark.range(5000, numPartitions=2).withColumn(
        "kind", F.expr("IF(id < 3, 'rare', IF(id < 9, NULL, 'common'))")
    )
    first, second = (
        sorted(sample_within_budget(df, F.lit(1), 100, by=F.col("kind")).collect())
        for df in (input_df, input_df.repartition(3))
    )
    assert first == second
    assert [row.kind for row in first] == ["rare"] * 3 + ["common"] * (len(first) - 3)
    assert 40 <= len(first) <= 53


def test_fingerprints_depend_on_every_word_byte_and_ignore_context():
    # Synthetic words of every length up to 40 that differ only by one byte or in length.
    words = {
        "a" * i + char + "a" * (size - i)
        for size in range(40)
        for i in range(size + 1)
        for char in "ab\x00"
    }
    sorted_words = sorted(words)
    fingerprints = TextBuffer.of(sorted_words).split().fingerprints().tolist()
    assert len(set(fingerprints)) == len(words)
    assert (
        TextBuffer.of([" ".join(reversed(sorted_words))])
        .split()
        .fingerprints()
        .tolist()
        == fingerprints[::-1]
    )
    assert TextBuffer.of([None, ""]).split().fingerprints().tolist() == []
