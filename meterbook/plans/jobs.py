"""Job entry points that build or maintain a store from the tables in a data directory.

Jobs that write accept a ``store_dir`` for the new store. If it is omitted, they use a scratch store
in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.arguments import DateWindow
from meterbook.datasets import DELIVERY_WINDOW, HISTORY_CUTOFF, DataCatalog
from meterbook.operators.clean import diff_trips
from meterbook.operators.report import compute_daily_metrics, diff_reports
from meterbook.plans import corrections, maintenance, quarantine, refresh, requests
from meterbook.quality import suites
from meterbook.schemas import CARD, CASH, FLEETS
from meterbook.sources.store import Store


def clean_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the clean trip table from the full history, recording its quality checks."""
    store = DataCatalog(spark, data_dir).new_store(store_dir)
    refresh.rebuild_clean(store)
    trips = store.clean_trips()
    suites.CLEAN_SUITE.record(store, trips)
    return trips


def daily_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the daily report directly from the full history, recording its quality checks."""
    store = Store.open(spark, store_dir)
    refresh.replace_report(
        store, compute_daily_metrics(DataCatalog(spark, data_dir).labelled_trips())
    )
    suites.REPORT_SUITE.record(store, store.report.read())
    return store.daily_report()


def _split_history_at_cutoff(
    catalog: DataCatalog, cutoff: str, store_dir: str | None
) -> tuple[Store, DataFrame]:
    """Return a store whose clean table is built from loads before ``cutoff``, and the remaining rows."""
    store = catalog.new_store(store_dir, with_history=False)
    is_before_cutoff = F.col("loaded_at") < cutoff
    refresh.replace_clean(store, catalog.history().filter(is_before_cutoff))
    return store, catalog.history().filter(~is_before_cutoff)


def merge_clean_trips(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = HISTORY_CUTOFF,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge loads from ``cutoff`` onward into a clean table built from earlier loads; return the changes."""
    store, incremental_rows = _split_history_at_cutoff(
        DataCatalog(spark, data_dir), cutoff, store_dir
    )
    old_version = store.clean.version()
    days = refresh.merge_into_clean(store, incremental_rows)
    return diff_trips(
        store.clean.read_days(days, old_version), store.clean.read_days(days)
    )


def upsert_daily_report(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = HISTORY_CUTOFF,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert the days affected by loads from ``cutoff`` onward, and return the report with change types."""
    store, incremental_rows = _split_history_at_cutoff(
        DataCatalog(spark, data_dir), cutoff, store_dir
    )
    refresh.rebuild_report(store)
    old_report = store.report.read()
    refresh.merge_into_clean(store, incremental_rows)
    refresh.update_report(store)
    return diff_reports(old_report, store.report.read())


def compact_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate replayed rows in the ingested table without affecting the cleaning output."""
    return maintenance.compact(
        DataCatalog(spark, data_dir).new_store(store_dir), keep_counts=True
    )


def relabel_payment_codes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fix swapped cash and card labels in the payment lookup, and compare card metrics before and after."""
    catalog = DataCatalog(spark, data_dir)
    return maintenance.relabel(
        catalog.new_store(store_dir),
        maintenance.swap_labels(catalog.lookup(), CASH, CARD),
    )


def replay_quarantined_rows(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DELIVERY_WINDOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the source rows, repair and replay quarantined rows, and return the report rows that changed."""
    catalog = DataCatalog(spark, data_dir)
    store = catalog.new_store(store_dir, with_history=False)
    store.ingested.append(catalog.ingested_deliveries(window))
    quarantine.set_aside(
        store, {fleet: catalog.delivered(fleet) for fleet in FLEETS}, window
    )
    refresh.update_tables(store)
    return quarantine.replay(store, window, str(data_dir))


def report_latest_editions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the report from each day's latest load, and compare it with the report for all loads."""
    return corrections.report_latest_loads(
        DataCatalog(spark, data_dir).new_store(store_dir)
    )


def roll_back_loads(
    spark: SparkSession,
    data_dir: str,
    loaded_from: str = "2024-10-01",
    loaded_before: str = "2024-11-01",
    store_dir: str | None = None,
) -> DataFrame:
    """Build the tables from the full history, roll back loads in a time range, and return the daily impact."""
    return corrections.roll_back(
        DataCatalog(spark, data_dir).new_store(store_dir), loaded_from, loaded_before
    )


def plan_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly source files for each valid run request."""
    return requests.build_source_manifest(DataCatalog(spark, data_dir).requests())


def dry_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run request would succeed, and how many files and rows it would load."""
    catalog = DataCatalog(spark, data_dir)
    return requests.dry_run(catalog.requests(), catalog.deliveries())


def replay_run_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Restore a lost ingested table from the run request log, and summarize it per file."""
    catalog = DataCatalog(spark, data_dir)
    return requests.replay(
        Store.open(spark, store_dir),
        catalog.requests(),
        catalog.deliveries(),
        str(data_dir),
    )
