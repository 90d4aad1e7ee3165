"""Store maintenance: history compaction, payment lookup corrections and table reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.numbers import exact_sum
from meterbook.functions.times import format_month
from meterbook.operators.clean import (
    DEFAULT_LIMITS,
    Limits,
    drop_outliers,
    label_payments,
)
from meterbook.operators.ingest import LINEAGE_COLUMNS
from meterbook.operators.report import REPORT_KEY, compute_daily_metrics
from meterbook.plans import refresh
from meterbook.schemas import INGESTED
from meterbook.session import materialize, scale_parallelism
from meterbook.sources.store import Store

_CARD_METRICS = {
    "card_trips": "card_trip_count",
    "card_share": "card_trip_share_pct",
    "tip_rate": "tip_rate_pct_card",
}


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate on the non-lineage columns, keeping the earliest loaded row and adding ``copy_count``.

    Ties are broken by the lowest source month, then source URL.
    """
    dedup_cols = [name for name in INGESTED.names if name not in LINEAGE_COLUMNS]
    return (
        history.groupBy(*dedup_cols)
        .agg(
            F.min(F.struct(*LINEAGE_COLUMNS)).alias("first_copy"),
            F.count("*").alias("copy_count"),
        )
        .select("*", "first_copy.*")
        .select(*INGESTED.names, "copy_count")
    )


def compact(store: Store, keep_counts: bool = False) -> DataFrame:
    """Overwrite the ingested table with its deduplicated rows, and return them.

    The new rows are committed only once fully written, so an interruption loses no data. With
    ``keep_counts`` the result includes ``copy_count``, at the cost of materializing a scratch copy.
    """
    base_version = store.ingested.version()
    clean_version = store.clean.version()
    if not base_version.number:
        raise LookupError(f"Nothing has been ingested in {store.root}.")
    history = store.ingested.scan(base_version.folders)
    deduped = deduplicate_history(history)
    with scale_parallelism(store.spark, history.count()):
        if keep_counts:
            deduped = materialize(deduped, "collapsed")
        store.ingested.commit(
            base_version,
            store.ingested.stage(
                deduped.hint("rebalance", "taxi_type", "source_month")
            ),
        )
    if clean_version.built_from.get("history") == base_version.number:
        # Duplicates never affect cleaning, so the next run need not rebuild an up-to-date clean table.
        store.clean.commit(
            clean_version,
            clean_version.folders,
            changed_days=[],
            history=base_version.number + 1,
        )
    return deduped if keep_counts else store.ingested.read()


def swap_labels(lookup: DataFrame, label_a: str, label_b: str) -> DataFrame:
    """Return the payment lookup with two labels swapped."""
    return lookup.replace(
        {label_a: label_b, label_b: label_a}, subset="payment_type_name"
    )


def complete_lookup(
    lookup: DataFrame, ingested: DataFrame, default_label: str = "Unlisted"
) -> DataFrame:
    """Return the payment lookup with any missing ingested codes added under ``default_label``."""
    missing_codes = (
        ingested.select("payment_type_id")
        .distinct()
        .join(lookup, "payment_type_id", "anti")
    )
    return lookup.unionByName(
        missing_codes.withColumn("payment_type_name", F.lit(default_label))
    )


def relabel(
    store: Store, new_lookup: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Overwrite the payment lookup, rebuild downstream tables, and compare old and new daily card metrics."""
    old_lookup = store.lookup.read()
    store.lookup.replace(new_lookup)
    if store.clean.version().number:
        refresh.relabel_clean(store)
    if refresh.is_derived_from_history(store):
        refresh.update_clean(store, limits)
    refresh.rebuild_report(store)

    trips = drop_outliers(store.clean.read()).drop("payment_type_name")
    before = compute_daily_metrics(
        label_payments(trips, old_lookup), list(_CARD_METRICS.values())
    )
    before = before.withColumnsRenamed(
        {metric: f"{name}_before" for name, metric in _CARD_METRICS.items()}
    )
    after = store.report.read().withColumnsRenamed(
        {metric: f"{name}_after" for name, metric in _CARD_METRICS.items()}
    )
    comparison_cols = [
        f"{name}_{suffix}" for name in _CARD_METRICS for suffix in ("before", "after")
    ]
    return after.join(before, list(REPORT_KEY)).select(
        *REPORT_KEY, "trip_count", *comparison_cols
    )


def reconcile_monthly_totals(store: Store) -> DataFrame:
    """Compare current ingested row counts with reported trips and revenue, per fleet and pickup month."""
    keys = ["taxi_type", "trip_month"]

    def aggregate_by_month(df: DataFrame, time_col: str, *aggs: Column) -> DataFrame:
        return (
            df.withColumn("trip_month", format_month(time_col))
            .groupBy(*keys)
            .agg(*aggs)
        )

    ingested = aggregate_by_month(
        store.ingested.read(), "pickup_datetime", F.count("*").alias("row_count")
    )
    reported = aggregate_by_month(
        store.report.read(),
        "trip_date",
        F.sum("trip_count").alias("trip_count"),
        exact_sum(F.col("total_revenue_amount")).alias("total_revenue_amount"),
    )
    return ingested.join(reported, keys, "left").fillna(
        0, ["trip_count", "total_revenue_amount"]
    )


def compare_reconciliations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two monthly reconciliations to show whether a rerun added rows without double-counting trips."""
    keys = ["taxi_type", "trip_month"]
    return (
        before.toDF(*keys, "ingested_before", "trips_before", "revenue_before")
        .join(
            after.toDF(*keys, "ingested_after", "trips_after", "revenue_after"),
            keys,
            "full",
        )
        .select(
            *keys,
            "ingested_before",
            "ingested_after",
            "trips_before",
            "trips_after",
            "revenue_after",
        )
        .fillna(0)
    )
