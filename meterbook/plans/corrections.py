"""Load corrections: superseding earlier loads with a reload, and rolling back bad loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.times import date_of
from meterbook.functions.trips import normalize_label
from meterbook.operators.clean import (
    DEFAULT_LIMITS,
    Limits,
    build_unlabelled_trips,
    diff_trips,
)
from meterbook.operators.joins import join_summary
from meterbook.operators.report import REPORT_KEY, totals
from meterbook.plans import refresh
from meterbook.schemas import DAILY_REPORT
from meterbook.session import materialize, scale_parallelism
from meterbook.sources.store import Store

_CHANGE_TYPE_BY_METRIC = {
    "trips_removed": "delete",
    "trips_restored": "insert",
    "trips_changed": "update",
}


def get_latest_loads(history: DataFrame) -> DataFrame:
    """Return the latest load's rows for each fleet, source month and pickup date, including duplicates."""
    df = history.withColumns(
        {
            "fleet": normalize_label(F.col("taxi_type")),
            "day": date_of("pickup_datetime"),
        }
    )
    keys = ["fleet", "source_month", "day"]
    # max() on a string column forces a sort-based aggregation, so deduplicate the loads first.
    latest = (
        df.select(*keys, "loaded_at")
        .distinct()
        .groupBy(*keys)
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    return join_summary(df, latest, [*keys, "loaded_at"], "semi").select(
        *history.columns
    )


def report_latest_loads(store: Store, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Rebuild the clean table and report from the latest loads, and compare with the report for all loads.

    Trips omitted from a reload are dropped, and trips with a corrected total are no longer counted
    twice. The ingested table is unchanged. Because the rebuilt tables no longer reflect its full
    history, pipeline runs refuse to update them; call this again after further loads.
    """
    history = store.ingested.read()
    refresh.replace_clean(store, get_latest_loads(history), limits)
    refresh.rebuild_report(store)
    baseline = totals(
        build_unlabelled_trips(history, limits), *REPORT_KEY
    ).withColumnRenamed("trip_count", "all_trips")
    cents_diff = F.rint(F.col("total_revenue_amount") * 100) - F.coalesce(
        "revenue_cents", F.lit(0)
    )
    trip_diff = F.col("trip_count") - F.coalesce("all_trips", F.lit(0))
    joined = store.report.read().join(baseline, list(REPORT_KEY), "left")
    return joined.select(
        *DAILY_REPORT.names,
        trip_diff.alias("trip_change"),
        (cents_diff / 100).alias("revenue_change"),
    )


def roll_back(
    store: Store,
    loaded_from: datetime | str,
    loaded_before: datetime | str,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Delete the rows loaded in a UTC time range, and restore the trips and metrics they superseded.

    For each day and fleet with trips before or after the rollback, returns the number of trips removed,
    restored and changed, along with the new trip count and revenue. Only affected folders and days are
    rewritten, and each table is committed atomically, so an interruption cannot lose unrelated rows.
    The operation is idempotent: rerunning it completes an interrupted rollback and is otherwise a no-op.
    """
    start, end = (
        datetime.fromisoformat(str(bound)) for bound in (loaded_from, loaded_before)
    )
    if start.tzinfo or end.tzinfo or end <= start:
        raise ValueError(
            f"{loaded_from} to {loaded_before} is not a span of UTC times without an offset."
        )
    in_range = (F.col("loaded_at") >= str(start)) & (F.col("loaded_at") < str(end))
    refresh.update_tables(store, limits)
    old_clean_version = store.clean.version()
    old_report = store.report.read()
    if days := refresh.count_rows_per_day(store.ingested.read().filter(in_range)):
        store.ingested.delete(in_range)
        refresh.reclean_days(store, days, limits)
        refresh.update_report(store)

    before = store.clean.read_days(days, old_clean_version)
    after = store.clean.read_days(days)
    change_counts = (
        diff_trips(before, after)
        .groupBy(date_of("pickup_datetime").alias("trip_date"), "taxi_type")
        .agg(
            *(
                F.count_if(F.col("change_type") == change).alias(name)
                for name, change in _CHANGE_TYPE_BY_METRIC.items()
            )
        )
    )
    with scale_parallelism(store.spark, before.count()):
        change_counts = materialize(change_counts, "effects")
    keys = list(REPORT_KEY)
    summary = (
        old_report.select(*keys)
        .join(store.report.read(), keys, "full")
        .join(change_counts, keys, "left")
    )
    return summary.select(
        *keys, *_CHANGE_TYPE_BY_METRIC, "trip_count", "total_revenue_amount"
    ).fillna(0)
