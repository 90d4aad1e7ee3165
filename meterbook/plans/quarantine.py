"""Quarantine, repair and replay of source rows rejected during ingestion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.arguments import DateWindow
from meterbook.functions.times import date_of, format_utc_now
from meterbook.operators import ingest
from meterbook.operators.clean import DEFAULT_LIMITS, ROUTE_KEY, Limits
from meterbook.operators.report import METRIC_COLUMNS, REPORT_KEY
from meterbook.plans.refresh import update_tables
from meterbook.schemas import FLEETS, STRING, TRIP_FILE_SCHEMAS, schema
from meterbook.session import run_concurrently
from meterbook.sources.monthly import source_url_col
from meterbook.sources.store import Store
from meterbook.sources.tables import Batch, Table


def quarantine_table(store: Store, fleet: str) -> Table:
    """Return a fleet's quarantine table, which has the source columns plus ``file_month`` and ``reason``."""
    default_table = store.table(
        f"quarantine_{fleet}",
        schema(TRIP_FILE_SCHEMAS[fleet], file_month=STRING, reason=STRING),
    )
    return store.table(f"quarantine_{fleet}", default_table.stored_schema())


def _normalize_with_source_row(raw_df: DataFrame, fleet: str) -> DataFrame:
    return ingest.normalize_schema(
        raw_df,
        fleet,
        source_month=F.col("file_month"),
        source_row=F.struct(*raw_df.columns),
    )


def get_rejected_rows(raw_df: DataFrame, fleet: str, window: DateWindow) -> DataFrame:
    """Return the unmodified source rows rejected for the date window, with the first failed rule as ``reason``."""
    reason = ingest.first_failed_rule(ingest.ingestion_rules(window)).alias("reason")
    return (
        _normalize_with_source_row(raw_df, fleet)
        .select("source_row.*", reason)
        .dropna(subset="reason")
    )


def set_aside(
    store: Store, raw_by_fleet: Mapping[str, DataFrame], window: DateWindow
) -> DataFrame:
    """Overwrite each fleet's ``quarantine_FLEET`` table with its rejected rows and return an overview.

    The rows keep their source schema, so they can be repaired and replayed.
    The operation is idempotent: rerunning it adds no duplicates.
    """

    def quarantine_fleet(fleet: str) -> DataFrame:
        rejected = get_rejected_rows(raw_by_fleet[fleet], fleet, window)
        table = store.table(f"quarantine_{fleet}", rejected.schema)
        table.replace(rejected)
        return ingest.normalize_schema(
            table.read(), fleet, file_month=F.col("file_month"), reason=F.col("reason")
        )

    return ingest.union_sources(
        run_concurrently(store.spark, quarantine_fleet, list(raw_by_fleet))
    ).select(
        "taxi_type",
        "file_month",
        "reason",
        "vendor_id",
        *ingest.TIMESTAMP_COLUMNS,
        *ROUTE_KEY,
        "total_amount",
    )


def repair(df: DataFrame) -> DataFrame:
    """Fill defaults in normalized rows: 1 for a null or zero passenger count, and 0 for null tips and tolls."""
    passenger_count = F.coalesce(F.nullif("passenger_count", F.lit(0)), F.lit(1))
    return df.withColumn("passenger_count", passenger_count).fillna(
        0, ["tip_amount", "tolls_amount"]
    )


def replay(
    store: Store, window: DateWindow, source: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Load quarantined rows that pass validation after :func:`repair`, and return the changed report rows.

    Loaded rows get their file's URL under ``source`` and are removed from quarantine; the rest remain
    unmodified. Each quarantine table version is appended at most once, so a rerun neither duplicates
    nor loses rows, even after a failure between the ingested and quarantine commits.
    """
    old_report = store.report.read()
    base_version = store.ingested.version()
    is_valid = ingest.passes(ingest.ingestion_rules(window)).eqNullSafe(True)
    for fleet in FLEETS:
        table = quarantine_table(store, fleet)
        if version := table.version().number:
            repaired = repair(_normalize_with_source_row(table.read(), fleet))
            valid_rows = ingest.to_ingested(
                repaired.filter(is_valid),
                source_url_col(source),
                F.lit(format_utc_now()),
            )
            store.ingested.append(valid_rows, Batch(f"quarantine_{fleet}", version))
            table.replace(repaired.filter(~is_valid).select("source_row.*"))
    update_tables(store, limits)
    replayed = store.ingested.scan(store.ingested.appended_since(base_version.number))
    return _diff_report_days(old_report, store.report.read(), replayed)


def _diff_report_days(
    before: DataFrame, after: DataFrame, replayed: DataFrame
) -> DataFrame:
    keys = list(REPORT_KEY)
    old = F.col("old")
    new = F.col("new")
    replayed_counts = replayed.groupBy(
        date_of("pickup_datetime").alias("trip_date"), "taxi_type"
    ).count()
    return (
        before.select(*keys, F.struct(*METRIC_COLUMNS).alias("old"))
        .join(after.select(*keys, F.struct(*METRIC_COLUMNS).alias("new")), keys, "full")
        .filter(~old.eqNullSafe(new))
        .join(replayed_counts, keys, "left")
        .select(
            *keys,
            F.when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
            .alias("change_type"),
            F.col("count").alias("replayed_rows"),
            old["trip_count"].alias("trips_before"),
            new["trip_count"].alias("trips_after"),
            old["total_revenue_amount"].alias("revenue_before"),
            new["total_revenue_amount"].alias("revenue_after"),
        )
        .fillna(0)
    )
