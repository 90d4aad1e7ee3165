"""Pack tokenized documents into fixed-capacity training sequences with little padding.

The planner only needs the histogram of piece lengths. The plan's slots are ordered by length, Spark
indexes the pieces by length, and the n-th piece is assigned to the n-th slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.llm.arrays import expand_ranges, lengths_to_offsets
from meterbook.llm.packing_plan import PackingPattern, plan_packing
from meterbook.llm.tasks import (
    Columns,
    map_batches,
    get_shuffle_partitions,
    expand_struct,
)
from meterbook.llm.texts import blocks
from meterbook.llm.tokenizing import CachingEncoder, read_tokenizer
from meterbook.operators.joins import join_summary
from meterbook.session import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2

_MAX_PIECES_PER_GROUP = 1_000_000


def tokenize_and_split(
    docs: DataFrame,
    *,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian, 32 bits
    each). Only a document's first piece can be shorter than ``capacity``. A null or empty text yields one
    piece containing only ``end_id``. Duplicate rows and null ids get their own pieces; other columns are ignored.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_definition)
            for rows, texts in blocks(batch["text"]):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
                piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
                ends = (
                    doc_lengths[doc_indices]
                    - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
                )
                lengths = np.minimum(ends, capacity)
                buffers = [
                    None,
                    pa.py_buffer(ids.itemsize * lengths_to_offsets(lengths)),
                    pa.py_buffer(ids),
                ]
                yield {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "piece": piece_indices,
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ),
                }

    text_df = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_batches(
        text_df,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _index_by_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Return each row as a ``piece`` struct with a contiguous index, ``number``, ordered by length.

    Frequent lengths are salted into groups of bounded size, which are indexed in parallel.
    """
    group_size = min(
        _MAX_PIECES_PER_GROUP,
        math.ceil(histogram.sum() / (4 * get_shuffle_partitions(pieces))) or 1,
    )
    salts_per_length = F.from_json(
        F.lit(str((-(-histogram // group_size)).tolist())), "array<long>"
    )
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.get(salts_per_length, F.col("length").cast("int")),
    )
    salted_df = pieces.select(
        F.struct("*").alias("piece"), "length", salt.alias("salt")
    )
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", salt_offset.alias("before"))
    )
    length_offset = F.get(
        F.from_json(F.lit(str(lengths_to_offsets(histogram).tolist())), "array<long>"),
        F.col("length").cast("int"),
    )
    index_in_group = (
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy("piece.doc_id", "piece.piece")
        )
        - 1
    )
    indexed_df = join_summary(
        salted_df.withColumn("within", index_in_group),
        salt_offsets_df,
        ["length", "salt"],
    )
    return indexed_df.select(
        "piece", (length_offset + F.col("before") + F.col("within")).alias("number")
    )


def _lookup_placement(plan: list[PackingPattern], slot_index: Column) -> Column:
    """Return the sequence id and offset for ``slot_index``, with the plan's slots ordered by length."""
    runs, first_sequence_id = [], 0
    for pattern in plan:
        offset = 0
        for length, repeats in pattern.runs:
            runs.append((length, first_sequence_id, offset, repeats, pattern.count))
            offset += length * repeats
        first_sequence_id += pattern.count
    lengths, first_sequence_ids, offsets, repeats, counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = lengths_to_offsets(repeats * counts)

    def lookup_slots(indices: pa.Array) -> pa.Array:
        indices = indices.to_numpy()
        run = np.searchsorted(run_starts, indices, "right") - 1
        sequence_index, repeat_index = np.divmod(
            indices - run_starts[run], repeats[run]
        )
        placements = [
            first_sequence_ids[run] + sequence_index,
            offsets[run] + repeat_index * lengths[run],
        ]
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    return F.arrow_udf(lookup_slots, "sequence_id long, offset long")(slot_index)


def pack_pieces(pieces: DataFrame, *, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces`` (``doc_id``, ``piece``, ``length``).

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing ``sequence_id`` and
    ``offset`` columns are overwritten; all others are preserved. Duplicate rows each get their own slot.
    Raises ``ValueError`` if any length is null or not between 1 and ``capacity``.
    """
    pieces = materialize(pieces, "pieces")
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in pieces.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}."
        )
    placement = _lookup_placement(plan_packing(histogram), F.col("number"))
    packed_df = expand_struct(_index_by_length(pieces, histogram), placement)
    passthrough_cols = [
        F.col("piece")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return packed_df.select(*passthrough_cols, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
