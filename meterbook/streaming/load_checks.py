"""Streaming data quality monitoring of ingested rows, per source file."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterbook.operators.ingest import FLOAT_COLUMNS
from meterbook.schemas import BIGINT, BOOLEAN, FLEETS, INGESTED, STRING, schema
from meterbook.sources.store import Store
from meterbook.sources.tables import Batch, Table
from meterbook.streaming.readers import StreamSource, start_foreach_batch

VIOLATION_FLAGS = ("bad_type", "negative", "unmapped")
_COUNT_COLUMN_TO_FLAG = {
    f"{flag}_count": flag for flag in (*VIOLATION_FLAGS, "offending")
}


def counts_table(store: Store) -> Table:
    """Return the table of row counts, latest load times and violation counts per source file."""
    table_schema = schema(
        source_url=STRING,
        row_count=BIGINT,
        last_loaded_at=STRING,
        **dict.fromkeys(_COUNT_COLUMN_TO_FLAG, BIGINT),
    )
    return store.table("load_checks", table_schema)


def quarantine_table(store: Store) -> Table:
    """Return the table of quarantined rows, with one flag per violation type."""
    return store.table(
        "quarantine", schema(INGESTED, **dict.fromkeys(VIOLATION_FLAGS, BOOLEAN))
    )


def flag_violations(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add one flag per violation type and an overall ``offending`` flag. Values are validated as stored."""
    payment_codes_df = lookup_df.select(
        "payment_type_id", F.lit(True).alias("listed")
    ).distinct()
    violations = {
        "bad_type": ~F.col("taxi_type").isin(*FLEETS),
        "negative": reduce(
            or_, (F.col(name) < 0 for name in ("passenger_count", *FLOAT_COLUMNS))
        ),
        "unmapped": F.col("listed").isNull(),
    }
    return (
        rows.join(payment_codes_df, "payment_type_id", "left")
        .withColumns(
            {
                name: F.coalesce(condition, F.lit(False))
                for name, condition in violations.items()
            }
        )
        .select(
            *INGESTED.names,
            *VIOLATION_FLAGS,
            reduce(or_, map(F.col, VIOLATION_FLAGS)).alias("offending"),
        )
    )


def update_counts(counts_df: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Merge newly flagged rows into the running counts per source file."""
    increments_df = flagged_df.select(
        "source_url",
        F.lit(1).alias("row_count"),
        F.col("loaded_at").alias("last_loaded_at"),
        *(
            F.col(flag).cast("int").alias(name)
            for name, flag in _COUNT_COLUMN_TO_FLAG.items()
        ),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("row_count", *_COUNT_COLUMN_TO_FLAG)
    ]
    # max() on a string column forces a sort-based aggregation, so pre-aggregate per load first.
    load_counts_df = increments_df.groupBy("source_url", "last_loaded_at").agg(
        *sum_exprs
    )
    last_loaded_at = F.max("last_loaded_at").alias("last_loaded_at")
    return (
        counts_df.unionByName(load_counts_df)
        .groupBy("source_url")
        .agg(last_loaded_at, *sum_exprs)
    )


def watch_loads(
    rows: StreamSource, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the counts per source file and quarantines each invalid row exactly once."""
    counts = counts_table(store)
    quarantine = quarantine_table(store)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        flagged_df = flag_violations(batch_df, store.lookup.read())
        quarantine.append(flagged_df.filter("offending"), batch)
        counts.replace(update_counts(counts.read(), flagged_df), batch)

    return start_foreach_batch(rows, store, "load_checks", process_batch, every)
