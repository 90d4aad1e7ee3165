"""Detect benchmark contamination in a training corpus with suffix arrays and remove the affected documents.

Each task builds a word-level suffix array over a shard of documents and binary-searches it for every
suffix of every benchmark item. Spark tokenizes the benchmark and materializes it in size-limited
blocks, which are sent to the shards one at a time, so the search never shuffles the corpus.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Matches
never cross document or item boundaries. Null texts have no words. Item ids are cast to strings, and
null item ids become the empty string.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import (
    expand_ranges,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from meterbook.llm.suffix_array import QuerySearch, SuffixArray
from meterbook.llm.tasks import (
    Columns,
    map_batches,
    map_shards,
    single_row_batch,
    apply_text_udf,
    total_text_bytes,
    expand_struct,
)
from meterbook.llm.texts import TextBuffer, blocks, byte_class
from meterbook.session import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_WORD_BYTE_CLASS = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_HIT_SCHEMA = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
_BLOCK_SCHEMA = "shard int, ids array<binary>, codes array<long>, vocabulary array<binary>, lengths array<long>"
_MATCH_SCHEMA = (
    "item_id string, n_words long, item_start long, doc_id long, doc_start long"
)


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items, stored as dictionary-encoded words with per-item offsets."""

    ids: pa.Array
    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def _tokenize_block(rows: Iterator[dict]) -> Iterator[Columns]:
    shards, ids, texts = zip(
        *dict.fromkeys((row["shard"], row["item_id"], row["text"]) for row in rows)
    )
    words = TextBuffer.of(list(texts)).lowered().split(_WORD_BYTE_CLASS)
    codes, vocabulary = words.encode()
    yield single_row_batch(
        shard=shards[0],
        ids=ids,
        codes=codes,
        vocabulary=vocabulary.to_pylist(),
        lengths=words.counts(),
    )


def _materialize_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more materialized blocks of about ``block_bytes`` each."""
    item_id = (
        F.coalesce(F.col("item_id").cast("string"), F.lit(""))
        .cast("binary")
        .alias("item_id")
    )
    items = benchmark.select(
        item_id, F.make_valid_utf8("text").cast("binary").alias("text")
    )
    num_blocks = max(1, math.ceil(total_text_bytes(items) / block_bytes))
    sharded_items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    )
    tokenized = materialize(
        map_shards(sharded_items, num_blocks, _tokenize_block, _BLOCK_SCHEMA),
        "benchmark",
    )
    return [
        tokenized.where(F.col("shard") == block_id).drop("shard")
        for block_id in range(num_blocks)
    ]


def _load_block(block: DataFrame) -> _BenchmarkBlock:
    """Collect a materialized block to the driver. It has one row, or none if no items were assigned to it."""
    ids, codes, vocabulary, lengths = (
        column.combine_chunks().flatten() for column in block.toArrow()
    )
    offsets = lengths_to_offsets(lengths.to_numpy())
    return _BenchmarkBlock(
        ids.cast(pa.string(), safe=False),
        codes.to_numpy(),
        vocabulary.cast(pa.large_binary()),
        offsets,
    )


class _ShardIndex:
    """A suffix array over one shard, with the longest match for every item suffix in a benchmark block."""

    def __init__(self, texts: TextBuffer, items: _BenchmarkBlock) -> None:
        words = texts.lowered().split(_WORD_BYTE_CLASS)
        codes, vocabulary = words.encode()
        # Terminate each document with a unique sentinel so matches cannot cross documents.
        self.index = SuffixArray.of(
            np.insert(codes, words.offsets[1:], len(vocabulary) + np.arange(len(texts)))
        )
        self.offsets = words.offsets + np.arange(len(words.offsets))
        query = (
            pc.index_in(items.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[items.codes]
        )
        self.search = QuerySearch(self.index, query)
        self.items = items
        self.item_of = offsets_to_segment_ids(items.offsets)
        suffixes = np.arange(len(query))
        self.lengths, self.intervals = self.search.longest(
            suffixes, items.offsets[self.item_of + 1] - suffixes
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to its document index and its offset within that document."""
        documents = np.searchsorted(self.offsets, positions, "right") - 1
        return documents, positions - self.offsets[documents]

    def hits(self, window: int) -> Columns:
        """Return each document's word count, the spans covered by matching windows, and their item ids."""
        min_lengths = np.minimum(np.diff(self.items.offsets), window)[self.item_of]
        suffixes = np.flatnonzero(self.lengths >= min_lengths)
        lengths, (low, high) = self.search.longest(suffixes, min_lengths[suffixes])
        # Identical windows share an interval. Deduplicate them so it is scanned once rather than per item.
        _, first, window_ids = np.unique(
            low * (window + 1) + lengths, return_index=True, return_inverse=True
        )
        hit_counts = (high - low)[first]
        positions = self.index.starts[expand_ranges(low[first], hit_counts)]
        hit_windows = np.repeat(np.arange(len(first)), hit_counts)

        starts, ends = merge_spans(positions, positions + lengths[first][hit_windows])
        span_documents, local_starts = self.locate(starts)
        spans = pa.StructArray.from_arrays(
            [local_starts, local_starts + ends - starts], ["start", "end"]
        )
        window_docs = pd.DataFrame(
            {"window": hit_windows, "document": self.locate(positions)[0]}
        ).drop_duplicates()
        window_items = pd.DataFrame(
            {"window": window_ids, "item": self.item_of[suffixes]}
        ).drop_duplicates()
        pairs = (
            window_docs.merge(window_items)
            .drop(columns="window")
            .drop_duplicates()
            .sort_values("document")
        )
        return {
            "n_words": np.diff(self.offsets) - 1,
            "hit_spans": self._by_document(span_documents, spans),
            "item_ids": self._by_document(
                pairs["document"].to_numpy(),
                self.items.ids.take(pairs["item"].to_numpy()),
            ),
        }

    def _by_document(self, documents: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(documents, np.arange(len(self.offsets))), values
        )

    def longest_matches(self, doc_ids: pa.Array) -> Columns:
        """Return all occurrences of each item's longest match, breaking ties by earliest position in the item."""
        order = np.lexsort((-self.lengths, self.item_of))
        best_suffixes = order[np.unique(self.item_of, return_index=True)[1]]
        best_suffixes = best_suffixes[self.lengths[best_suffixes] > 0]
        low, high = (bound[best_suffixes] for bound in self.intervals)
        documents, starts = self.locate(
            self.index.starts[expand_ranges(low, high - low)]
        )
        best_suffixes = np.repeat(best_suffixes, high - low)
        return {
            "item_id": self.items.ids.take(self.item_of[best_suffixes]),
            "n_words": self.lengths[best_suffixes],
            "item_start": best_suffixes
            - self.items.offsets[self.item_of[best_suffixes]],
            "doc_id": doc_ids.take(documents),
            "doc_start": starts,
        }


def _hits(block: DataFrame, window: int, shard_bytes: int) -> Column:
    items = _load_block(block)
    return apply_text_udf(
        lambda texts: _ShardIndex(texts, items).hits(window), _HIT_SCHEMA, shard_bytes
    )


def _text_key() -> Column:
    """Return the text digest as a join key. Hits depend only on the text, so duplicate or null ids are safe."""
    return F.unhex(F.sha2("text", 256))


def _materialize_hits(docs: DataFrame, hits: Column) -> DataFrame:
    """Materialize the join key and hits of each distinct text that has at least one hit."""
    doc_hits = docs.select(_text_key().alias("key"), hits.alias("hits")).select(
        "key", "hits.hit_spans", "hits.item_ids"
    )
    return materialize(
        doc_hits.where(F.size("hit_spans") > 0).dropDuplicates(["key"]), "contamination"
    )


def _with_earlier_hits(marked: DataFrame, earlier_hits: DataFrame) -> DataFrame:
    """Append the materialized hits from earlier blocks to the ``hit_spans`` and ``item_ids`` columns."""
    names = ("hit_spans", "item_ids")
    padding = "_" * max(map(len, marked.columns))
    key_col = f"_key{padding}"
    hits_col = f"_hits{padding}"
    collected_hits = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in names)
    )
    hits_by_text = earlier_hits.groupBy(F.col("key").alias(key_col)).agg(
        collected_hits.alias(hits_col)
    )
    joined = marked.withColumn(key_col, _text_key()).join(hits_by_text, key_col, "left")
    merged_cols = {
        name: F.coalesce(F.concat(F.col(name), F.col(hits_col)[name]), F.col(name))
        for name in names
    }
    return joined.withColumns(merged_cols).drop(key_col, hits_col)


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted, possibly overlapping spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("reach")), add_span
    )["words"]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate every row of ``docs`` with its matches against ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter and non-empty.
    Adds or overwrites these columns: ``n_words``; ``hit_spans``, the word ranges covered by matching
    windows; ``n_hit``, the number of covered words; ``item_ids``, the sorted, distinct ids of the matching
    items; and ``contaminated``. Rows are searched independently, so duplicates and null ids are
    preserved. The corpus is scanned once per ``block_bytes`` of benchmark text. Only keys and hits
    are materialized between passes, and they are joined back to the rows after the final pass.
    """
    *earlier_blocks, last_block = _materialize_blocks(benchmark, block_bytes)
    earlier_hits = [
        _materialize_hits(docs, _hits(block, window, shard_bytes))
        for block in earlier_blocks
    ]
    marked = expand_struct(docs, _hits(last_block, window, shard_bytes))
    if earlier_hits:
        marked = _with_earlier_hits(
            marked, functools.reduce(DataFrame.union, earlier_hits)
        )
    marked = marked.withColumns(
        {
            "hit_spans": F.sort_array("hit_spans"),
            "item_ids": F.sort_array(F.array_distinct("item_ids")),
        }
    )
    return marked.withColumns(
        {
            "n_hit": _count_covered_words(F.col("hit_spans")),
            "contaminated": F.size("hit_spans") > 0,
        }
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`mark_contamination` and return the rest unchanged."""
    marked = mark_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, **options
    )
    return marked.where(~F.col("contaminated")).select("row.*")


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the longest verbatim match across all shards for each item that shares a word with the corpus.

    Returns ``item_id``, ``n_words`` and the match location: ``item_start``, ``doc_id`` and ``doc_start``.
    Starts are zero-based word offsets. Ties are broken by the smallest location, in that column order.
    """

    def search_batches(
        items: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in blocks(batch["text"], shard_bytes):
                yield _ShardIndex(texts, items).longest_matches(batch["doc_id"][rows])

    def select_longest(matches: DataFrame) -> DataFrame:
        best_match = F.min(
            F.struct(
                (-F.col("n_words")).alias("rank"),
                "n_words",
                "item_start",
                "doc_id",
                "doc_start",
            )
        )
        return (
            matches.groupBy("item_id")
            .agg(best_match.alias("best"))
            .select("item_id", "best.*")
            .drop("rank")
        )

    def find_matches(block: DataFrame) -> DataFrame:
        return map_batches(
            corpus, functools.partial(search_batches, _load_block(block)), _MATCH_SCHEMA
        )

    corpus = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    *earlier_blocks, last_block = _materialize_blocks(benchmark, block_bytes)
    earlier_matches = [
        materialize(select_longest(find_matches(block)), "matches")
        for block in earlier_blocks
    ]
    return select_longest(
        functools.reduce(DataFrame.union, earlier_matches, find_matches(last_block))
    )
