"""Streaming jobs that incrementally update the ingested table, the clean table and the daily report.

Each function takes a stream of ingested rows, from :mod:`meterbook.streaming.readers`, and returns
the running query. Jobs that clean rows use the store's payment lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterbook.operators.clean import DEFAULT_LIMITS, Limits
from meterbook.operators.ingest import LINEAGE_COLUMNS
from meterbook.plans.refresh import merge_into_clean, update_tables
from meterbook.sources.store import Store
from meterbook.sources.tables import Batch
from meterbook.streaming.readers import StreamSource, start_foreach_batch


def keep_ingested(
    rows: StreamSource, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch to the ingested table exactly once."""
    return start_foreach_batch(rows, store, "ingested", store.ingested.append, every)


def keep_clean(
    rows: StreamSource,
    store: Store,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the clean table. Use this when the ingested history is stored elsewhere."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge_into_clean(store, batch_df, limits, batch)

    return start_foreach_batch(
        rows, store, "clean", process_batch, every, lambda df: df.drop(*LINEAGE_COLUMNS)
    )


def keep_report(
    rows: StreamSource,
    store: Store,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each micro-batch, merge it into the clean table, and upsert the affected report dates."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        store.ingested.append(batch_df, batch)
        update_tables(store, limits)

    return start_foreach_batch(rows, store, "report", process_batch, every)
