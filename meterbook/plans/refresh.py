"""Incrementally refresh the clean table and the report from the ingested table.

All duplicates of a trip share its pickup date, so new rows affect only their own days. Each table
records its lineage; an update recomputes the days changed since the last build, and falls back to a
full rebuild if the ingested history was overwritten or the lookup table or limits changed. Either way
the result matches a full rebuild, and the next update recovers from an interrupted one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.times import parse_seconds
from meterbook.operators import clean
from meterbook.operators.buckets import build_day_buckets
from meterbook.operators.clean import DEFAULT_LIMITS, Limits
from meterbook.operators.report import compute_daily_metrics
from meterbook.session import ROWS_PER_TASK, scale_parallelism
from meterbook.sources.store import Store
from meterbook.sources.tables import Batch, is_on_dates

_ROWS_PER_FILE = 2 * ROWS_PER_TASK


def _cleaning_config(store: Store, limits: Limits) -> dict[str, Any]:
    """Return the limits and a lookup table checksum, the clean table's only dependencies besides its input rows."""
    lookup = store.lookup.read()
    digest = lookup.agg(
        F.sum(F.xxhash64(*lookup.columns).cast("decimal(38, 0)"))
    ).first()[0]
    return asdict(limits) | {"lookup": str(digest)}


def _count_by_day(rows: DataFrame, day: Column) -> Counter[str]:
    counts = rows.groupBy(day.alias("day")).count().dropna()
    return Counter(dict(counts.select(F.col("day").cast("string"), "count").collect()))


def count_rows_per_day(ingested_df: DataFrame) -> Counter[str]:
    """Count rows per pickup date. Uses the date prefix where possible to avoid parsing timestamps twice."""
    pickup_str = F.col("pickup_datetime")
    day = F.coalesce(
        F.left(pickup_str, F.lit(len("YYYY-MM-DD"))).try_cast("date"),
        parse_seconds(pickup_str).cast("date"),
    )
    return _count_by_day(ingested_df, day)


def _build_stored_trips(
    store: Store, candidates: DataFrame, rows: Counter[str], limits: Limits
) -> DataFrame:
    """Build the clean table rows, partitioning each day across tasks according to its count in ``rows``."""
    with scale_parallelism(store.spark, rows.total()):
        num_partitions = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = build_day_buckets(
        store.spark, F.col("trip_date"), rows, num_partitions, _ROWS_PER_FILE
    )
    return clean.to_stored_trips(
        candidates, store.lookup.read(), limits, num_partitions, buckets
    )


def replace_clean(
    store: Store,
    ingested_df: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    history: int | None = None,
) -> None:
    """Clean the given rows and overwrite the clean table. ``history`` is their ingested table version, if any."""
    daily_counts = count_rows_per_day(ingested_df)
    rules = _cleaning_config(store, limits)
    deduplicated_df = _build_stored_trips(
        store, clean.filter_plausible_rows(ingested_df, limits), daily_counts, limits
    )
    with scale_parallelism(store.spark, daily_counts.total()):
        store.clean.replace(deduplicated_df, history=history, rules=rules)


def is_derived_from_history(store: Store) -> bool:
    """Return whether the clean table is empty or derived solely from the store's ingested table."""
    version = store.clean.version()
    return not version.folders or version.built_from.get("history") is not None


def rebuild_clean(store: Store, limits: Limits = DEFAULT_LIMITS) -> None:
    """Rebuild the clean table from the full ingested table. Raise if trips from other sources would be lost."""
    if not is_derived_from_history(store):
        raise ValueError(
            f"The clean table in {store.root} was not made from that store's ingested table."
        )
    ingested_version = store.ingested.version()
    replace_clean(
        store,
        store.ingested.scan(ingested_version.folders),
        limits,
        ingested_version.number,
    )


def reclean_days(
    store: Store, days: Collection[str], limits: Limits = DEFAULT_LIMITS
) -> None:
    """Recompute the given days from the ingested table. All other days must already be up to date."""
    ingested_version = store.ingested.version()
    ingested_df = store.ingested.scan(ingested_version.folders).filter(
        is_on_dates("pickup_datetime", days)
    )
    daily_counts = count_rows_per_day(ingested_df)
    deduplicated_df = _build_stored_trips(
        store, clean.filter_plausible_rows(ingested_df, limits), daily_counts, limits
    )
    with scale_parallelism(store.spark, daily_counts.total()):
        store.clean.replace_days(deduplicated_df, days, history=ingested_version.number)


def merge_into_clean(
    store: Store,
    ingested_df: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    batch: Batch | None = None,
    history: int | None = None,
) -> list[str]:
    """Merge newly ingested rows into the clean table and return the affected pickup dates.

    A row that outranks the stored record updates the trip, or deletes it if the row is an outlier.
    The merge is idempotent and recomputes only the affected days. If the rows come from the ingested
    table, ``history`` is the ingested version that the clean table reflects after the merge.
    """
    daily_counts = count_rows_per_day(ingested_df)
    existing_df = store.clean.read_days(daily_counts)
    daily_counts += _count_by_day(existing_df, F.col("trip_date"))
    candidates = clean.union_with_stored_trips(
        existing_df, clean.filter_plausible_rows(ingested_df, limits)
    )
    with scale_parallelism(store.spark, daily_counts.total()):
        store.clean.replace_days(
            _build_stored_trips(store, candidates, daily_counts, limits),
            daily_counts,
            batch,
            history=history,
        )
    return sorted(daily_counts)


def relabel_clean(store: Store) -> None:
    """Update stored payment labels from the current lookup table, without scanning the ingested table."""
    version = store.clean.version()
    unlabelled_df = store.clean.scan(version.folders).drop("payment_type_name")
    rules = version.built_from.get("rules", {}) | {
        "lookup": _cleaning_config(store, DEFAULT_LIMITS)["lookup"]
    }
    store.clean.replace(
        clean.label_payments(unlabelled_df, store.lookup.read()), rules=rules
    )


def update_clean(store: Store, limits: Limits = DEFAULT_LIMITS) -> None:
    """Refresh the clean table from the ingested table, merging incrementally where possible."""
    lineage = store.clean.version().built_from
    ingested_version = store.ingested.version()
    can_merge = lineage.get("history") is not None and lineage[
        "rules"
    ] == _cleaning_config(store, limits)
    appended_folders = (
        store.ingested.appended_since(lineage["history"]) if can_merge else None
    )
    if appended_folders is None:
        rebuild_clean(store, limits)
    elif appended_folders:
        merge_into_clean(
            store,
            store.ingested.scan(appended_folders),
            limits,
            history=ingested_version.number,
        )


def replace_report(
    store: Store, report_df: DataFrame, clean_version: int | None = None
) -> None:
    """Overwrite the report table. With at most two rows per calendar day, it is too small to partition."""
    store.report.replace(report_df.hint("rebalance"), clean=clean_version)


def rebuild_report(store: Store) -> None:
    """Rebuild the report by aggregating the full clean table."""
    version = store.clean.version()
    trips = clean.drop_outliers(store.clean.scan(version.folders))
    replace_report(store, compute_daily_metrics(trips), version.number)


def upsert_report(store: Store, days: Collection[str]) -> None:
    """Recompute the given report days from the clean table, deleting days that no longer have trips."""
    version = store.clean.version()
    recomputed_df = compute_daily_metrics(
        clean.drop_outliers(store.clean.read_days(days, version))
    )
    unchanged_df = store.report.read().filter(~is_on_dates("trip_date", days))
    replace_report(store, unchanged_df.unionByName(recomputed_df), version.number)


def update_report(store: Store) -> None:
    """Refresh the report from the clean table, recomputing only changed days where possible."""
    last_clean_version = store.report.version().built_from.get("clean")
    changed_days = (
        store.clean.days_changed_since(last_clean_version)
        if last_clean_version
        else None
    )
    if changed_days is None:
        rebuild_report(store)
    elif changed_days:
        upsert_report(store, changed_days)


def update_tables(store: Store, limits: Limits = DEFAULT_LIMITS) -> None:
    """Refresh the clean table from the ingested table, then refresh the report."""
    update_clean(store, limits)
    update_report(store)
