"""Streaming aggregations per pickup location: demand in one-hour sliding windows, and pickup sessions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions.numbers import unbounded_cents
from meterbook.functions.times import (
    SECONDS_PER_DAY,
    clock_seconds,
    date_of,
    from_clock_seconds,
)
from meterbook.operators.clean import TRIP_KEY, filter_plausible_rows
from meterbook.schemas import (
    BIGINT,
    CLEAN_STORED,
    TIMESTAMP_NTZ,
    DOUBLE,
    STRING,
    schema,
)
from meterbook.session import materialize
from meterbook.sources.store import Store
from meterbook.sources.tables import (
    Batch,
    DatePartitionedTable,
    collect_distinct_dates,
    is_on_dates,
)
from meterbook.streaming.readers import StreamSource, start_foreach_batch

HALF_HOUR_SECONDS = 30 * 60

_SESSION_KEY = ("pickup_location_id", "taxi_type")


def demand_table(store: Store) -> DatePartitionedTable:
    """Return the table of trip counts and revenue per pickup location, in one-hour windows sliding every 30 minutes."""
    table_schema = schema(
        pickup_location_id=BIGINT,
        window_start=TIMESTAMP_NTZ,
        trip_count=BIGINT,
        total_cents=BIGINT,
    )
    return store.dated_table("location_demand", table_schema, "window_start")


def sessions_table(store: Store) -> DatePartitionedTable:
    """Return the table of pickup sessions per fleet and location."""
    table_schema = schema(
        taxi_type=STRING,
        pickup_location_id=BIGINT,
        first_pickup=TIMESTAMP_NTZ,
        last_pickup=TIMESTAMP_NTZ,
        pickup_count=BIGINT,
    )
    return store.dated_table("busy_spells", table_schema, "last_pickup")


def _counted_trips_table(store: Store) -> DatePartitionedTable:
    table_schema = schema(
        **{name: CLEAN_STORED[name].dataType for name in TRIP_KEY}
        | {"total_cents": DOUBLE}
    )
    return store.dated_table("location_demand_trips", table_schema, "pickup_datetime")


def explode_sliding_windows(trips_df: DataFrame) -> DataFrame:
    """Explode each trip into one row for each of the two sliding windows that contain its pickup."""
    half_hour_bucket = F.floor(clock_seconds("pickup_datetime") / HALF_HOUR_SECONDS)
    window_starts = F.array(
        *(
            from_clock_seconds((half_hour_bucket - offset) * HALF_HOUR_SECONDS)
            for offset in (0, 1)
        )
    )
    revenue_cents = F.col("total_cents").try_cast("bigint").alias("total_cents")
    return trips_df.select(
        "pickup_location_id",
        F.explode(window_starts).alias("window_start"),
        F.lit(1).alias("trip_count"),
        revenue_cents,
    )


def _select_trip_keys(rows: DataFrame) -> DataFrame:
    """Select the trip keys of plausible rows, with cents as doubles so an overflow cannot fail the stream."""
    return (
        filter_plausible_rows(rows)
        .withColumn("total_cents", unbounded_cents("total_amount"))
        .select(*TRIP_KEY)
    )


def track_demand(
    rows: StreamSource, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the demand table, deduplicating plausible trips within and across batches.

    If a window's revenue overflows a bigint, its ``total_cents`` stays null, but its trips are still counted.
    """
    demand = demand_table(store)
    counted_trips = _counted_trips_table(store)
    revenue_cents = F.when(
        F.every(F.isnotnull("total_cents")), F.try_sum("total_cents")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if counted_trips.contains(batch):
            return
        base = counted_trips.version()
        dates = collect_distinct_dates(
            explode_sliding_windows(batch_df), "window_start"
        )
        new_trips_df = materialize(
            batch_df.distinct().join(
                counted_trips.read_days(dates), list(TRIP_KEY), "anti"
            ),
            "trips",
        )
        staged_folders = counted_trips.stage(counted_trips.gather(new_trips_df))
        windows_df = (
            demand.read_days(dates)
            .unionByName(explode_sliding_windows(new_trips_df))
            .groupBy("pickup_location_id", "window_start")
            .agg(
                F.sum("trip_count").alias("trip_count"),
                revenue_cents.alias("total_cents"),
            )
        )
        # Commit the windows first: a replay after a failure between the commits still sees the same trips as new.
        demand.replace_days(demand.gather(windows_df), dates, batch)
        counted_trips.commit(base, base.folders + staged_folders, batch)

    return start_foreach_batch(
        rows, store, "location_demand", process_batch, every, _select_trip_keys
    )


def build_partial_sessions(rows: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate one session per location, fleet and ``gap_seconds`` bucket; no session can split within a bucket."""
    pickup = F.col("pickup_datetime")
    return (
        rows.filter(F.col("pickup_location_id") != 0)
        .withColumn("pickup_datetime", pickup.cast("timestamp_ntz"))
        .groupBy(
            *_SESSION_KEY, F.floor(clock_seconds(pickup) / gap_seconds).alias("slot")
        )
        .agg(
            F.min(pickup).alias("first_pickup"),
            F.max(pickup).alias("last_pickup"),
            F.count("*").alias("pickup_count"),
        )
        .drop("slot")
    )


def merge_sessions(sessions_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge sessions of the same location and fleet that overlap or are at most ``gap_seconds`` apart.

    Each key has at most about one session per bucket, so its window partition is bounded by time, not trip count.
    """
    window_spec = Window.partitionBy(*_SESSION_KEY).orderBy(
        "first_pickup", "last_pickup"
    )
    max_previous_end = F.max(clock_seconds("last_pickup")).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "breaks", clock_seconds("first_pickup") - max_previous_end > gap_seconds
        )
        .withColumn("spell", F.count_if("breaks").over(window_spec))
        .groupBy(*_SESSION_KEY, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("pickup_count").alias("pickup_count"),
        )
        .drop("spell")
    )


def _get_candidate_dates(
    dates: list[str], gap_seconds: int, earliest_starts: Mapping[str, str]
) -> set[str]:
    """Return the partition dates that may hold sessions affected by pickups on ``dates``.

    These are the dates within the session gap, plus the end date of any long session that overlaps them.
    """
    margin_days = math.ceil(gap_seconds / SECONDS_PER_DAY)
    nearby_dates = {
        str(date.fromisoformat(day) + timedelta(offset))
        for day in dates
        for offset in range(-margin_days, margin_days + 1)
    }
    return nearby_dates | {
        end
        for end, start in earliest_starts.items()
        if any(start <= day <= end for day in nearby_dates)
    }


def _get_changed_dates(
    before_df: DataFrame, after_df: DataFrame
) -> dict[str, str | None]:
    """Map each changed partition date to its earliest session start date after the update, or None if now empty."""
    signed_df = before_df.withColumn("sign", F.lit(-1)).unionByName(
        after_df.withColumn("sign", F.lit(1))
    )
    diff_df = signed_df.groupBy(*before_df.columns).agg(F.sum("sign").alias("sign"))
    dates_df = diff_df.groupBy(date_of("last_pickup").cast("string")).agg(
        F.min(F.when(F.col("sign") >= 0, date_of("first_pickup"))).cast("string"),
        F.some(F.col("sign") != 0).alias("differs"),
    )
    return dict(dates_df.filter("differs").drop("differs").collect())


def track_spells(
    rows: StreamSource,
    store: Store,
    gap_seconds: int = HALF_HOUR_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the sessions table. A late pickup can extend a session or merge two.

    Each batch reads only the date partitions its pickups can affect and overwrites only those that change.
    """
    sessions = sessions_table(store)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if sessions.contains(batch):
            return
        earliest_starts = sessions.version().built_from.get("earliest_starts", {})
        existing_df = sessions.read_days(
            _get_candidate_dates(
                collect_distinct_dates(batch_df, "pickup_datetime"),
                gap_seconds,
                earliest_starts,
            )
        )
        merged_df = materialize(
            merge_sessions(
                existing_df.unionByName(build_partial_sessions(batch_df, gap_seconds)),
                gap_seconds,
            ),
            "spells",
        )
        changed_dates = _get_changed_dates(existing_df, merged_df)
        earliest_starts = {
            end: start
            for end, start in (earliest_starts | changed_dates).items()
            if start and start < end
        }
        updated_df = sessions.gather(
            merged_df.filter(is_on_dates("last_pickup", changed_dates))
        )
        sessions.replace_days(
            updated_df, changed_dates, batch, earliest_starts=earliest_starts
        )

    return start_foreach_batch(
        rows,
        store,
        "busy_spells",
        process_batch,
        every,
        lambda df: df.select(*_SESSION_KEY, "pickup_datetime"),
    )
