"""Streaming readers for ingested rows and a ``foreachBatch`` helper to process them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from meterbook.arguments import DateWindow, parse_taxi_types
from meterbook.functions.times import format_utc_now
from meterbook.operators.ingest import to_ingested, union_sources, filter_loadable_rows
from meterbook.schemas import INGESTED, TRIP_FILE_SCHEMAS
from meterbook.session import (
    run_concurrently,
    create_literal_df,
    read_in_small_splits,
    session_settings,
)
from meterbook.sources import monthly
from meterbook.sources.store import Store
from meterbook.sources.tables import Batch


def _create_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files a week older than the newest, but late-arriving files must still be loaded.
    reader = (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", True)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@dataclass(frozen=True)
class LandingFileStream:
    """A stream of file arrivals and the date window used to filter the files' rows."""

    arrivals: DataFrame
    source: str
    window: DateWindow

    def read(self, arrivals_df: DataFrame) -> DataFrame:
        """Read a micro-batch of files as ingested rows, using each file's own schema as a batch run does."""
        spark, files = self.arrivals.sparkSession, []
        for taxi_type, month, paths in (
            arrivals_df.groupBy("fleet", "month").agg(F.collect_set("path")).collect()
        ):
            url = f"{self.source}/{monthly.file_name(taxi_type, month)}"
            files.append(
                monthly.SourceFile(
                    taxi_type, month, url, tuple(sorted(map(unquote, paths)))
                )
            )
        if not files:
            return create_literal_df(spark, [], INGESTED)
        raw_df = monthly.scan_files(
            spark, run_concurrently(spark, partial(monthly.with_layout, spark), files)
        )
        return to_ingested(
            filter_loadable_rows(raw_df, self.window),
            monthly.source_url_col(self.source),
            F.lit(format_utc_now()),
        )


# Input to the streaming jobs: a streaming DataFrame of ingested rows or a stream of monthly files.
StreamSource = DataFrame | LandingFileStream


def stream_landing_files(
    spark: SparkSession,
    source: str,
    window: DateWindow,
    taxi_types: str | Iterable[str] | None = None,
    files_per_batch: int | None = None,
) -> LandingFileStream:
    """Stream the window's monthly files as they land in ``source``, ingesting their loadable rows.

    Files must be moved into place atomically. Their schema may differ from the one declared for their
    taxi type. A corrupt file or a missing timestamp column fails the batch before anything is committed.
    """
    source, month_glob = str(source).rstrip("/"), "{" + ",".join(window.months) + "}"

    def stream_arrivals(taxi_type: str) -> DataFrame:
        raw_df = _create_stream_reader(
            spark, TRIP_FILE_SCHEMAS[taxi_type], files_per_batch
        ).parquet(f"{source}/{monthly.file_name(taxi_type, month_glob)}")
        return raw_df.select(
            F.lit(taxi_type),
            monthly.source_month_col(spark, source),
            "_metadata.file_path",
        )

    streams = (
        stream_arrivals(taxi_type).toDF("fleet", "month", "path")
        for taxi_type in parse_taxi_types(taxi_types)
    )
    return LandingFileStream(union_sources(streams), source, window)


def stream_history(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream already ingested rows from Parquet files as they land in ``path`` or its subdirectories."""
    return read_in_small_splits(
        spark,
        lambda session: _create_stream_reader(
            session, INGESTED, files_per_batch
        ).parquet(path),
    )


def start_foreach_batch(
    source: StreamSource,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Batch], None],
    trigger_interval: str | None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start or resume a ``foreachBatch`` query that is checkpointed in the store under ``name``.

    The query polls for new files every ``trigger_interval``, such as '1 minute'. Without an interval it
    processes all available files and stops. Spark cannot prune columns across the ``foreachBatch``
    boundary, so ``preprocess`` should select only the columns that ``process_batch`` needs.
    """
    is_file_stream = isinstance(source, LandingFileStream)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(
            store.spark, monthly.READ_SETTINGS if is_file_stream else {}
        ):
            process_batch(
                preprocess(source.read(batch_df)) if is_file_stream else batch_df,
                Batch(name, batch_id),
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        source.arrivals if is_file_stream else preprocess(source)
    ).writeStream.foreachBatch(run_batch)
    return (
        writer.option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
