"""Helpers for running array code in Spark tasks and shuffling arrays as compressed payloads.

One row per word or suffix would cost tens of bytes and a microsecond in every shuffle. The heavier
operators instead emit one *cell* per input block and destination *shard*: a row whose payload holds
the block's serialized arrays for that shard. Spark shuffles, sorts and recovers cells like any other rows.
"""

from __future__ import annotations

import ctypes
import itertools
import json
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterbook.llm.texts import BLOCK_BYTES, TextBuffer, blocks
from meterbook.session import MAX_SHUFFLE_PARTITIONS

Columns = Mapping[str, Sequence]

_ROWS_PER_BATCH = 64


def _release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield mappings of column name to values."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for columns in func(batches):
            pending.append(pa.RecordBatch.from_pydict(dict(columns), arrow_schema))
            pending_bytes += pending[-1].get_total_buffer_size()
            if pending_bytes >= BLOCK_BYTES or len(pending) >= _ROWS_PER_BATCH:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
        if pending:
            yield pa.concat_batches(pending)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def single_row_batch(**values: object) -> Columns:
    """Wrap a single row in the columnar format expected by :func:`map_batches`."""
    return {name: [value] for name, value in values.items()}


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting a few at a time because rows such as cells can be large."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[Columns]],
    schema: str,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Stream each group of rows through ``func``, sorted by ``order``. A group must not span partitions."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in itertools.groupby(iter_rows(batches), itemgetter(*keys)):
            yield from func(group)

    return map_batches(
        df.sortWithinPartitions(*keys, *order), process_partition, schema
    )


def repartition_by_modulo(
    df: DataFrame, partition_key: Column, num_partitions: int
) -> DataFrame:
    """Repartition by an integer key modulo the partition count, avoiding the skew of hashing a few large groups."""
    num_partitions = min(num_partitions, MAX_SHUFFLE_PARTITIONS)
    return df.repartitionById(
        num_partitions, F.pmod(partition_key, F.lit(num_partitions)).cast("int")
    )


def map_shards(
    cells_df: DataFrame,
    num_shards: int,
    func: Callable[[Iterator[dict]], Iterable[Columns]],
    schema: str,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Repartition cells evenly by ``shard`` and stream each shard's cells through ``func``."""
    return map_groups(
        repartition_by_modulo(cells_df, F.col("shard"), num_shards),
        ["shard"],
        func,
        schema,
        order,
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards: one per ``shard_bytes`` of text, and at least one per shuffle partition."""
    return max(
        get_shuffle_partitions(docs), math.ceil(total_text_bytes(docs) / shard_bytes)
    )


def serialize_arrays(*arrays: np.ndarray, level: int = 1) -> bytes:
    """Serialize arrays into one compressed payload. Values are split into byte planes so small ones compress well."""
    header = json.dumps([(array.dtype.str, len(array)) for array in arrays]).encode()
    byte_planes = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T.ravel()
        for array in arrays
    )
    return zstandard.compress(b"".join([header, b"\n", *byte_planes]), level)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize a payload produced by :func:`serialize_arrays`."""
    raw = zstandard.decompress(payload)
    offset = raw.index(b"\n") + 1
    arrays = []
    for dtype, length in json.loads(raw[:offset]):
        itemsize = np.dtype(dtype).itemsize
        byte_planes = np.frombuffer(raw, np.uint8, itemsize * length, offset).reshape(
            itemsize, length
        )
        arrays.append(np.ascontiguousarray(byte_planes.T).reshape(-1).view(dtype))
        offset += itemsize * length
    return arrays


def apply_text_udf(
    func: Callable[[TextBuffer], Columns], schema: str, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply ``func`` to blocks of the ``text`` column and return the results as a struct column.

    ``func`` must return one row per text. Invalid UTF-8 is converted to replacement characters first.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(column: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(dict(func(texts)), arrow_schema)
            for _, texts in blocks(column, block_bytes)
        ]
        _release_memory()
        return pa.concat_batches(
            batches or [pa.RecordBatch.from_pylist([], arrow_schema)]
        ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(run, spark_schema).asNondeterministic()(
        F.make_valid_utf8("text")
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = "_fields_" + "_" * max(map(len, df.columns))
    struct_df = df.withColumn(temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.names
    return (
        struct_df.drop(*field_names)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )
