"""Load the payment lookup table and monthly trip files into a store."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.arguments import DateWindow, parse_taxi_types
from meterbook.functions.times import format_utc_now
from meterbook.operators.ingest import (
    first_failed_rule,
    to_ingested,
    ingestion_rules,
    filter_loadable_rows,
)
from meterbook.quality import suites
from meterbook.session import run_concurrently, session_settings
from meterbook.sources import monthly
from meterbook.sources.lookup import default_lookup, read_lookup_csv
from meterbook.sources.monthly import SourceFile
from meterbook.sources.store import Store
from meterbook.sources.tables import Batch

log = logging.getLogger(__name__)

_FILE_KEY = ["taxi_type", "source_month"]


@dataclass(frozen=True)
class FileOutcome:
    """The load result for one planned file. ``rows_in_file`` is None if it could not be read.

    For a skipped file, ``reason`` is missing, unreadable, empty, or the most commonly failed
    ingestion rule. ``error`` is set for missing and unreadable files.
    """

    taxi_type: str
    source_month: str
    status: str
    rows_in_file: int | None
    rows_loaded: int
    source_url: str
    loaded_at: str
    reason: str | None
    error: str | None


class NothingLoadedError(RuntimeError):
    """Raised when no planned file has a valid row. The ingested table is unchanged."""

    def __init__(self, outcomes: Sequence[FileOutcome]) -> None:
        reasons = "; ".join(
            f"{outcome.source_url}: {outcome.reason}" for outcome in outcomes
        )
        super().__init__(f"No file gave a usable row ({reasons}).")
        self.outcomes = outcomes


def replace_lookup(store: Store, csv_path: str | None = None) -> None:
    """Overwrite the payment lookup table from a CSV file, or with the defaults if none is given."""
    spark = store.spark
    store.lookup.replace(
        read_lookup_csv(spark, csv_path) if csv_path else default_lookup(spark)
    )


def load_lookup(store: Store, csv_path: str | None = None) -> DataFrame:
    """Overwrite the payment lookup table, record its quality check results and return the table."""
    replace_lookup(store, csv_path)
    lookup_df = store.lookup.read()
    suites.LOOKUP_SUITE.record(store, lookup_df)
    return lookup_df


def load_files(
    store: Store,
    source: str,
    window: DateWindow,
    fleets: str | Iterable[str] | None = None,
    full_refresh: bool = False,
    batch: Batch | None = None,
) -> list[FileOutcome]:
    """Append valid rows from the window's files to the ingested table without deduplicating.

    With ``full_refresh``, overwrite the table instead. Missing and corrupt files are skipped entirely,
    and each file's outcome is stored and returned. An already committed ``batch`` is not
    read again. Raises ``NothingLoadedError`` if no file has a valid row, and
    ``MissingColumnError`` if a file lacks a timestamp column.
    """
    planned_files = monthly.plan_files(source, window, parse_taxi_types(fleets))
    if store.ingested.contains(batch):
        return []
    outcomes = _load(store, planned_files, window, full_refresh, batch)
    if not any(outcome.rows_loaded for outcome in outcomes):
        raise NothingLoadedError(outcomes)
    return outcomes


def load_trips(
    store: Store,
    source: str,
    window: DateWindow,
    fleets: str | Iterable[str] | None = None,
) -> DataFrame:
    """Append the window's files, record quality check results and return the ingested table."""
    load_files(store, source, window, fleets)
    suites.record_ingested_checks(store)
    return store.ingested.read()


def retry_skipped(store: Store) -> list[FileOutcome]:
    """Retry only the skipped files that have not been loaded successfully for the same window.

    The files and their windows come from the stored outcomes since the last full refresh. Loading
    no rows is not an error, and repeated or interrupted retries do not create duplicates.
    """
    table = store.ingested
    current_version = table.version()
    is_loaded = F.col("status") == monthly.LOADED

    def is_committed(load_number: int) -> bool:
        version = store.loads.read(load_number)["version"]
        return (
            version <= current_version.number
            and table.version(version).built_from.get("load") == load_number
        )

    skipped_df = (
        store.file_outcomes.read()
        .filter(
            F.col("load_number") >= current_version.built_from.get("full_refresh", 0)
        )
        .groupBy("window_start", "window_end", *_FILE_KEY, "source_url")
        .agg(
            F.collect_list(F.when(is_loaded, F.col("load_number"))),
            F.every(is_loaded).alias("never_skipped"),
        )
        .filter(~F.col("never_skipped"))
    )
    pending_files = defaultdict(list)
    for start, end, taxi_type, month, url, load_numbers, _ in sorted(
        skipped_df.collect()
    ):
        if not any(map(is_committed, load_numbers)):
            file = SourceFile(taxi_type, month, url)
            pending_files[DateWindow.of(start, end), file.source].append(file)
    return [
        outcome
        for (window, _), files in pending_files.items()
        for outcome in _load(store, files, window)
    ]


def summarize_file_attempts(store: Store) -> DataFrame:
    """Return each monthly file's first and last skip reason, first error, and attempt and ingested row counts."""
    attempts_df = (
        store.file_outcomes.read()
        .groupBy(*_FILE_KEY)
        .agg(
            F.min_by("reason", "load_number").alias("first_reason"),
            F.min_by("error", "load_number").alias("first_error"),
            F.max_by("reason", "load_number").alias("final_reason"),
            F.count("*").cast("int").alias("attempts"),
        )
    )
    row_counts_df = (
        store.ingested.read().groupBy(*_FILE_KEY).agg(F.count("*").alias("row_count"))
    )
    return attempts_df.join(row_counts_df, _FILE_KEY, "left").fillna(0, ["row_count"])


def _load(
    store: Store,
    planned_files: Sequence[SourceFile],
    window: DateWindow,
    full_refresh: bool = False,
    batch: Batch | None = None,
) -> list[FileOutcome]:
    """Record each planned file's outcome, then commit any valid rows."""
    spark, table = store.spark, store.ingested
    with session_settings(spark, monthly.READ_SETTINGS):
        files = monthly.inspect_footers(spark, planned_files)
        try:
            folders, outcomes = _stage_files(store, window, files)
        except monthly.SPARK_ERRORS as error:
            if not monthly.get_corruption_reason(error):
                raise
            # Scan for corrupt pages only after a read fails, so healthy loads avoid the extra pass.
            folders, outcomes = _stage_files(
                store, window, monthly.inspect_pages(spark, files)
            )

    for outcome in outcomes:
        log.info(
            "%s: %s",
            outcome.source_url,
            outcome.error or outcome.reason or f"{outcome.rows_loaded} rows loaded",
        )
    # The load record and table version reference each other so a retry can check whether the commit succeeded.
    base_version = table.version()
    load_number = len(store.loads) + 1
    store.loads.write(load_number, {"version": base_version.number + 1})
    metadata = {
        "load_number": load_number,
        "window_start": window.start.isoformat(),
        "window_end": window.end.isoformat(),
    }
    store.file_outcomes.append(asdict(outcome) | metadata for outcome in outcomes)
    if any(outcome.rows_loaded for outcome in outcomes):
        if full_refresh:
            table.commit(
                base_version, folders, batch, load=load_number, full_refresh=load_number
            )
        else:
            table.commit(
                base_version, base_version.folders + folders, batch, load=load_number
            )
    return outcomes


def _count_rows_per_file(rows: DataFrame) -> dict[tuple[str, str], int]:
    return {
        (taxi_type, month): count
        for taxi_type, month, count in rows.groupBy(*_FILE_KEY).count().collect()
    }


def _most_common_failures(
    rows: DataFrame, window: DateWindow
) -> dict[tuple[str, str], str]:
    """Return the most common first failed rule for each file, breaking ties alphabetically."""
    failure_counts = (
        rows.groupBy(
            *_FILE_KEY, first_failed_rule(ingestion_rules(window)).alias("reason")
        )
        .count()
        .collect()
    )
    sorted_failures = sorted(
        failure_counts, key=lambda row: (-row["count"], row.reason), reverse=True
    )
    return {(row.taxi_type, row.source_month): row.reason for row in sorted_failures}


def _stage_files(
    store: Store, window: DateWindow, files: Sequence[SourceFile]
) -> tuple[list[str], list[FileOutcome]]:
    """Stage valid rows from the readable files and return the staged folders and per-file outcomes."""
    spark, loaded_at = store.spark, format_utc_now()
    folders, source_counts, staged_counts, failure_reasons = [], {}, {}, {}
    if readable_files := [file for file in files if not file.fault]:
        source_df = monthly.scan_files(spark, readable_files)
        url_col = monthly.source_url_col(readable_files[0].source)
        folders = store.ingested.stage(
            to_ingested(
                filter_loadable_rows(source_df, window), url_col, F.lit(loaded_at)
            )
        )
        source_counts, staged_counts = run_concurrently(
            spark, _count_rows_per_file, [source_df, store.ingested.scan(folders)]
        )
    if rejected_files := [
        file
        for file in readable_files
        if (file.fleet, file.month) in source_counts.keys() - staged_counts.keys()
    ]:
        failure_reasons = _most_common_failures(
            monthly.scan_files(spark, rejected_files), window
        )
    outcomes = []
    for file in files:
        key = file.fleet, file.month
        status = file.fault or (
            monthly.LOADED if key in staged_counts else monthly.NO_USABLE_ROWS
        )
        reason = (
            None
            if key in staged_counts
            else file.fault or failure_reasons.get(key, monthly.EMPTY)
        )
        counts = None if file.fault else source_counts.get(key, 0), staged_counts.get(
            key, 0
        )
        outcomes.append(
            FileOutcome(*key, status, *counts, file.url, loaded_at, reason, file.error)
        )
    return folders, outcomes
