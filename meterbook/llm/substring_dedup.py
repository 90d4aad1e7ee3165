"""Exact substring deduplication: remove every repeated passage using a distributed merge sort of suffixes.

1. Sample suffixes to choose the shard range boundaries and detect hot cores, whose suffixes must be
   split further to avoid skew. The sample affects only load balancing, never the result.
2. For each block of texts, deduplicate and sort the anchored suffixes, then partition them into
   one front-coded run per shard.
3. For each shard, merge the runs with an LCP loser tree and find repeats from the merged LCP array.
4. Join the repeated spans back to their texts and remove them.
"""

from __future__ import annotations

import bisect
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import merge_spans, lengths_to_offsets, runs
from meterbook.llm.sampling import lot
from meterbook.llm.sparse_suffixes import (
    Suffix,
    extract_anchored_suffixes,
    core_length,
    find_hot_cores,
    find_repeat_extents,
    split_hot_suffixes,
)
from meterbook.llm.string_merge import front_decode, front_encode, lcp_array, merge_runs
from meterbook.llm.tasks import (
    Columns,
    map_batches,
    map_shards,
    single_row_batch,
    serialize_arrays,
    get_shuffle_partitions,
    total_text_bytes,
    unpack,
)
from meterbook.llm.texts import TextBuffer, blocks
from meterbook.session import materialize, session_settings

WINDOW_BYTES = 200

_RUN_BYTES = 8 * 2**20
_SHARD_BYTES = 8 * 2**20
_SAMPLES_PER_RANGE = 16
_SAMPLE_BOUNDS = (20_000, 500_000)
_SAMPLED_BYTES_PER_SUFFIX = 500
_HOT_CORE_MIN_SAMPLES = 4
_TEXT_COMPRESSION_LEVEL = 3

# Larger than any text, so spans from different texts can share one offset space without being merged.
_TEXT_STRIDE = 2**32

_CELL_SCHEMA = "shard int, is_run boolean, payload binary"
_SPAN_SCHEMA = "owner long, fingerprint long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed_spans array<struct<start: long, end: long>>, kept binary"


def _merge_spans_per_text(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge each text's spans and return the ``_SPAN_SCHEMA`` columns. ``keys`` holds (owner, fingerprint) rows."""
    unique_keys, text_indices = np.unique(keys, axis=0, return_inverse=True)
    starts, ends = merge_spans(
        text_indices * _TEXT_STRIDE + starts, text_indices * _TEXT_STRIDE + ends
    )
    return [
        *unique_keys[starts // _TEXT_STRIDE].T,
        starts % _TEXT_STRIDE,
        ends % _TEXT_STRIDE,
    ]


@dataclass(frozen=True)
class _SuffixSortPlan:
    """Range-partitions cores by ``splitters``, then hashes each range into ``lanes`` buckets that fit in memory."""

    window: int
    splitters: list[bytes]
    lanes: int
    hot: frozenset[bytes]

    def _shard(self, suffix: Suffix) -> int:
        core = suffix.right[: suffix.core]
        return zlib.crc32(core) % self.lanes * (
            len(self.splitters) + 1
        ) + bisect.bisect(self.splitters, core)

    def _distinct_suffixes(self, texts: TextBuffer) -> tuple[list[Suffix], np.ndarray]:
        """Return a block's distinct suffixes and the block-relative spans of those that occur more than once."""
        distinct, spans = {}, [np.zeros((0, 2), np.int64)]
        for suffixes in extract_anchored_suffixes(texts, self.window):
            duplicates = []
            for suffix in split_hot_suffixes(
                suffixes, self.window, self.hot.__contains__
            ):
                if (
                    first_seen := distinct.setdefault(suffix[:2], suffix)
                ) is not suffix:
                    duplicates += (first_seen, suffix)
            if duplicates:
                starts, ends = np.array(
                    [
                        (anchor - len(left), anchor + len(right))
                        for right, left, _, anchor in duplicates
                    ]
                ).T
                # Shorten spans by one byte while merging, so spans from adjacent texts stay separate.
                spans.append(np.column_stack(merge_spans(starts, ends - 1)) + [0, 1])
        return list(distinct.values()), np.concatenate(spans)

    def send_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each block's shuffle records: one for repeats within the block, and one sorted run per shard."""
        for batch in batches:
            for rows, texts in blocks(batch["text"], _RUN_BYTES):
                keys = np.column_stack(
                    [batch[name][rows].to_numpy() for name in ("owner", "fingerprint")]
                )
                suffixes, spans = self._distinct_suffixes(texts)
                text_indices = np.searchsorted(texts.offsets, spans[:, 0], "right") - 1
                spans_payload = serialize_arrays(
                    *keys[text_indices].T, *(spans.T - texts.offsets[text_indices])
                )
                yield single_row_batch(
                    shard=-1 - zlib.crc32(spans_payload) % 2**20,
                    is_run=False,
                    payload=spans_payload,
                )

                suffixes.sort(key=lambda suffix: suffix.right)
                shards = np.fromiter(
                    map(self._shard, suffixes), np.int64, len(suffixes)
                )
                order = np.argsort(shards, kind="stable")
                for shard, members in runs(shards[order]):
                    rights, lefts, _, positions = zip(
                        *(suffixes[member] for member in order[members].tolist())
                    )
                    text_indices = (
                        np.searchsorted(texts.offsets, positions, "right") - 1
                    )
                    locations = (
                        *keys[text_indices].T,
                        (positions - texts.offsets[text_indices]).astype(np.uint32),
                    )
                    yield single_row_batch(
                        shard=shard,
                        is_run=True,
                        payload=_serialize_run(rights, lefts, locations),
                    )

    def find_repeats(self, records: Iterator[dict]) -> Iterator[Columns]:
        """Merge a shard's runs and yield the spans of its repeated windows."""
        column_names = ("owner", "fingerprint", "start", "end")
        rights = []
        lefts = []
        lcps = []
        locations = []
        offsets = [0]
        for record in records:
            if not record["is_run"]:
                yield dict(zip(column_names, unpack(record["payload"])))
                continue
            for acc, values in zip(
                (rights, lefts, lcps, locations), _deserialize_run(record["payload"])
            ):
                acc += values
            offsets.append(len(rights))
        if rights:
            order, lcps = merge_runs(rights, lcps, offsets)
            repeat_indices, left_extents, right_extents = find_repeat_extents(
                [lefts[i] for i in order], np.array(lcps), self.window
            )
            locations = np.concatenate(locations)[np.array(order)[repeat_indices]]
            yield dict(
                zip(
                    column_names,
                    _merge_spans_per_text(
                        locations[:, :2],
                        locations[:, 2] - left_extents,
                        locations[:, 2] + right_extents,
                    ),
                )
            )


def _serialize_run(
    rights: tuple[bytes, ...],
    lefts: tuple[bytes, ...],
    locations: tuple[np.ndarray, ...],
) -> bytes:
    lcps = lcp_array(rights).astype(np.uint16)
    (tail_lengths, tails), (left_lengths, left_bytes) = front_encode(
        rights, lcps
    ), front_encode(lefts, 0 * lcps)
    return serialize_arrays(
        *locations,
        lcps,
        tail_lengths,
        left_lengths,
        tails,
        left_bytes,
        level=_TEXT_COMPRESSION_LEVEL,
    )


def _deserialize_run(
    payload: bytes,
) -> tuple[list[bytes], list[bytes], list[int], list[np.ndarray]]:
    *locations, lcps, tail_lengths, left_lengths, tails, left_bytes = unpack(payload)
    rights = front_decode(lcps, tail_lengths, tails)
    lefts = front_decode(0 * lcps, left_lengths, left_bytes)
    return rights, lefts, lcps.tolist(), [np.column_stack(locations)]


def _sample_suffixes(
    docs: DataFrame, window: int, corpus_bytes: int, sample_size: int
) -> list[Suffix]:
    """Sample about ``sample_size`` suffixes (at most twice that), taking a few from each of many random texts."""
    text_fraction = min(
        1.0, sample_size * _SAMPLED_BYTES_PER_SUFFIX / max(corpus_bytes, 1)
    )
    expected_count = (
        text_fraction * corpus_bytes * 2 / (window + 2 - core_length(window))
    )
    stride = max(1, round(expected_count / sample_size))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for _, texts in blocks(batch["text"]):
                for suffixes in extract_anchored_suffixes(texts, window):
                    sampled = dict.fromkeys(suffix[:2] for suffix in suffixes[::stride])
                    yield {
                        "right": [right for right, _ in sampled],
                        "left": [left for _, left in sampled],
                    }

    texts_df = docs.filter(lot("owner", "fingerprint") < text_fraction).select("text")
    sampled_rows = (
        map_batches(texts_df, sample_partition, "right binary, left binary")
        .orderBy(lot("right", "left"))
        .take(2 * sample_size)
    )
    return [
        Suffix(bytes(right), bytes(left), core_length(window), 0)
        for right, left in sampled_rows
    ]


def _plan_sort(docs: DataFrame, window: int) -> _SuffixSortPlan:
    corpus_bytes = total_text_bytes(docs)
    num_ranges = get_shuffle_partitions(docs)
    sample = _sample_suffixes(
        docs,
        window,
        corpus_bytes,
        int(np.clip(_SAMPLES_PER_RANGE * num_ranges, *_SAMPLE_BOUNDS)),
    )
    hot_cores = find_hot_cores(sample, window, _HOT_CORE_MIN_SAMPLES)
    cores = sorted(
        suffix.right[: suffix.core]
        for suffix in set(split_hot_suffixes(sample, window, hot_cores.__contains__))
    ) or [b""]
    splitters = [cores[len(cores) * i // num_ranges] for i in range(1, num_ranges)]
    return _SuffixSortPlan(
        window,
        splitters,
        max(1, math.ceil(corpus_bytes / num_ranges / _SHARD_BYTES)),
        hot_cores,
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for rows, texts in blocks(batch["text"]):
            spans = batch["spans"][rows]
            text_indices = np.repeat(
                np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
            )
            starts, ends = merge_spans(
                *(
                    text_indices * _TEXT_STRIDE + bound.to_numpy()
                    for bound in spans.flatten().flatten()
                )
            )
            (text_indices, starts), ends = (
                np.divmod(starts, _TEXT_STRIDE),
                ends % _TEXT_STRIDE,
            )
            kept_starts, kept_ends = (
                [0, *(texts.offsets[text_indices] + ends)],
                [*(texts.offsets[text_indices] + starts), None],
            )
            kept_bytes = b"".join(
                texts.raw[start:end] for start, end in zip(kept_starts, kept_ends)
            )
            span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
            removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            yield {
                "doc_id": batch["doc_id"][rows],
                "n_bytes": np.diff(texts.offsets),
                "removed_spans": pa.ListArray.from_arrays(span_offsets, removed_spans),
                "kept": list(
                    TextBuffer(
                        kept_bytes,
                        texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                    )
                ),
            }


def remove_repeated_passages(
    docs: DataFrame, *, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove every substring of ``window`` bytes that occurs more than once, in the same text or any other.

    All occurrences are removed, including overlapping ones, and matches never cross text boundaries.
    Returns, for each row, ``doc_id``, the UTF-8 length ``n_bytes``, the maximal ``removed_spans`` and the
    ``kept`` bytes. ``kept`` is binary because a span can end inside a multi-byte character.

    Null texts are treated as empty. Duplicate rows count as repeats of each other, and each gets its
    own output row, as do rows with a null or duplicate id. Other columns are ignored.
    """
    if not 1 <= window < 2**16:
        raise ValueError("The window must have from 1 to 65,535 bytes.")
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("owner")
    keyed_df = docs.select(
        "doc_id", "text", doc_key, F.xxhash64("text").alias("fingerprint")
    )
    sort_plan = _plan_sort(keyed_df, window)
    # Sort within partitions so that a retried task produces the same blocks.
    runs_df = map_batches(
        keyed_df.drop("doc_id").sortWithinPartitions("owner", "fingerprint"),
        sort_plan.send_runs,
        _CELL_SCHEMA,
    )
    spans_df = map_shards(
        runs_df, len(sort_plan.splitters) + 1, sort_plan.find_repeats, _SPAN_SCHEMA
    )
    spans_by_text_df = spans_df.groupBy("owner", "fingerprint").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    # The runs dominate disk usage. Materialize the spans so Spark can delete the runs before shuffling the texts.
    with session_settings(
        docs.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        spans_by_text_df = materialize(spans_by_text_df, "repeats")
    joined_df = keyed_df.join(spans_by_text_df, ["owner", "fingerprint"], "left")
    return map_batches(
        joined_df.select("doc_id", "text", "spans"), _remove_spans, _RESULT_SCHEMA
    )
