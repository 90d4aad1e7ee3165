"""Test suffix array search and decontamination against brute-force reference implementations."""

import re
import weakref
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from meterbook.llm import decontamination
from meterbook.llm.decontamination import (
    longest_matches,
    mark_contamination,
    remove_contaminated,
)
from meterbook.llm.suffix_array import QuerySearch, SuffixArray
from meterbook.llm.texts import TextBuffer
from tests.llm.corpora import to_multiset, documents, make_edge_case_documents, prose

SCHEMA = "item_id long, text string"
LONG_ITEM_WORDS = prose(1, 40).split()
ITEMS = [
    (10, " ".join(LONG_ITEM_WORDS)),
    (9, " ".join(LONG_ITEM_WORDS[25:]) + " and more"),
    (9, "short ITEM"),
    (3, None),
    (4, "?!"),
    (None, "no id here"),
    (5, "ha " * 12),
]
DOCUMENTS = [
    (
        1,
        prose(2, 30)
        + " "
        + "-".join(LONG_ITEM_WORDS[5:22]).replace("k", "K")
        + " "
        + prose(3, 30),
    ),
    (2, " ".join(LONG_ITEM_WORDS[:9])),
    (3, " ".join(LONG_ITEM_WORDS[9:18])),
    (4, " ".join(LONG_ITEM_WORDS + LONG_ITEM_WORDS)),
    (5, "a Short, item; short items"),
    (6, "ha " * 30 + "no id here"),
    *make_edge_case_documents(),
]


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(text):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in ITEMS if tokenize(item)
    ):
        size = min(10, len(item))
        ngrams = {item[pos : pos + size] for pos in range(len(item) - size + 1)}
        for pos in (
            pos for pos in range(len(words)) if words[pos : pos + size] in ngrams
        ):
            hit_positions.update(range(pos, pos + size))
            item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), tuple(sorted(item_ids)), bool(hit_positions)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(-1, 2), max_size=20)
)
def test_finds_longest_match_and_all_positions_for_each_query_suffix(text, query):
    text = [*text, 3]
    index = SuffixArray.of(np.array(text))
    suffixes = np.arange(len(query))
    assert index.starts.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lengths, (lows, highs) = QuerySearch(index, np.array(query, int)).longest(
        suffixes, len(query) - suffixes
    )
    for start, length, low, high in zip(suffixes, lengths, lows, highs):
        positions_by_length = [
            [
                pos
                for pos in range(len(text))
                if text[pos : pos + size] == query[start : start + size]
            ]
            for size in range(len(query) - start + 1)
        ]
        assert length == sum(map(bool, positions_by_length)) - 1
        assert sorted(index.starts[low:high]) == positions_by_length[length]


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 200, "block_bytes": 200}])
def test_hits_match_brute_force_search(spark, options):
    marked_df = mark_contamination(
        documents(spark, DOCUMENTS),
        spark.createDataFrame(ITEMS, SCHEMA).coalesce(1),
        **options,
    )
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in marked_df.collect()
    )
    assert actual == Counter(
        (doc_id, *reference_contamination(text)) for doc_id, text in DOCUMENTS
    )


def test_removes_contaminated_rows_and_preserves_others(spark):
    docs_df = documents(spark, DOCUMENTS)
    clean_df = remove_contaminated(
        docs_df, spark.createDataFrame(ITEMS, SCHEMA).coalesce(1)
    )
    assert clean_df.collect() == [
        row for row in docs_df.collect() if row.doc_id not in (1, 4, 5, 6)
    ]


def test_tokenizes_benchmark_on_executors_and_materializes_only_keys_and_hits(
    spark, tmp_path, monkeypatch
):
    original_split = TextBuffer.split

    def split_in_task(texts, members):
        return (
            original_split(texts, members)
            if TaskContext.get()
            else pytest.fail("Words were split outside a task.")
        )

    monkeypatch.setattr(TextBuffer, "split", split_in_task)
    docs_df = documents(spark, DOCUMENTS * 2)
    benchmark_df = spark.createDataFrame(ITEMS, SCHEMA).coalesce(1)
    monkeypatch.setattr("meterbook.session.shared_folder", lambda _: str(tmp_path))
    clean_df = remove_contaminated(docs_df, benchmark_df, block_bytes=200)
    assert Counter(clean_df.collect()) == Counter(
        row for row in docs_df.collect() if row.doc_id not in (1, 4, 5, 6)
    )
    stored_columns = {
        tuple(pq.read_schema(file).names)
        for file in tmp_path.glob("*contamination*/rows/*.parquet")
    }
    assert stored_columns == {("key", "hit_spans", "item_ids")}


@pytest.mark.parametrize("search", [mark_contamination, longest_matches])
def test_releases_each_block_before_loading_next(spark, monkeypatch, search):
    original_load = decontamination._load_block
    block_refs = []

    def load_and_track(block):
        assert all(ref() is None for ref in block_refs)
        block_refs.append(weakref.ref(items := original_load(block)))
        return items

    monkeypatch.setattr(decontamination, "_load_block", load_and_track)
    docs_df = documents(spark, [(1, "a b c"), (2, "d e"), (3, "f")], partitions=1)
    actual_df = search(
        docs_df, docs_df.withColumnRenamed("doc_id", "item_id"), block_bytes=3
    )
    assert len(block_refs) == 3 and sorted(
        row.n_words for row in actual_df.collect()
    ) == [1, 2, 3]


def test_finds_longest_match_across_shards(spark):
    docs_df = documents(
        spark, [(1, "a b x c d"), (2, "x x b c d x"), (3, "b c d"), (4, "e"), (5, None)]
    )
    benchmark_df = spark.createDataFrame(
        [(1, "a b c d e"), (2, "unknown words"), (3, "")], SCHEMA
    ).coalesce(1)
    assert [
        tuple(row)
        for row in longest_matches(docs_df, benchmark_df, shard_bytes=12).collect()
    ] == [("1", 3, 1, 2, 2)]


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df = spark.createDataFrame(ITEMS, SCHEMA).coalesce(1)
    assert mark_contamination(documents(spark, []), benchmark_df).collect() == []
    marked_df = mark_contamination(
        documents(spark, [(1, "two words")]), benchmark_df.limit(0)
    )
    assert to_multiset(marked_df, "n_words", "n_hit", "contaminated") == {
        (2, 0, False): 1
    }
