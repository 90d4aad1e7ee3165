"""A split block Bloom filter of trip IDs, stored as a table so that no single node has to hold it all.

Each row is a block of eight 64-bit words. An ID hashes to one block and sets one bit in each of its
words, so building the filter is one aggregation and a lookup is one equi-join. At about 21 bits per ID,
the false positive rate is about 1 in 5,000. There are no false negatives.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.schemas import BIGINT, schema
from meterbook.sources.store import Store
from meterbook.sources.tables import Table

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_IDS_PER_BLOCK = 24


def _bloom_filter_table(store: Store) -> Table:
    return store.table(
        "trip_id_filter", schema(block=BIGINT, **dict.fromkeys(_WORD_COLUMNS, BIGINT))
    )


def _add_hash_columns(df: DataFrame, num_blocks: int) -> DataFrame:
    return df.withColumns(
        {
            "block": F.pmod(F.xxhash64("trip_id"), F.lit(num_blocks)),
            "bits": F.xxhash64("trip_id", F.lit(1)),
        }
    )


def _bit_mask(word_index: int) -> Column:
    bit_position = F.shiftright("bits", 6 * word_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def write_bloom_filter(store: Store, history_df: DataFrame) -> None:
    """Build a Bloom filter of ingested trip IDs, sized by row count, and write it to the store."""
    num_blocks = history_df.count() // _IDS_PER_BLOCK + 1
    word_aggs = [
        F.bit_or(_bit_mask(i)).alias(name) for i, name in enumerate(_WORD_COLUMNS)
    ]
    _bloom_filter_table(store).replace(
        _add_hash_columns(history_df, num_blocks).groupBy("block").agg(*word_aggs),
        blocks=num_blocks,
    )


def count_probable_duplicates(store: Store, incoming_df: DataFrame) -> DataFrame:
    """For each incoming load, count all rows and those whose trip ID matches the stored Bloom filter."""
    table = _bloom_filter_table(store)
    version = table.version()
    if not version.number:
        raise LookupError(f"No filter of trip ids has been stored in {store.root}.")
    load_key = ("loaded_at", "source_url")
    might_contain = reduce(
        and_,
        (
            F.col(name).bitwiseAND(_bit_mask(i)) != 0
            for i, name in enumerate(_WORD_COLUMNS)
        ),
    )
    id_counts_df = incoming_df.groupBy(*load_key, "trip_id").count()
    return (
        _add_hash_columns(id_counts_df, version.built_from["blocks"])
        .join(table.scan(version.folders), "block", "left")
        .groupBy(*load_key)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(might_contain, F.col("count")).otherwise(0)).alias(
                "approx_known_rows"
            ),
        )
    )
