"""Validation and deduplication of the ingested table into one clean row per trip.

Terms used throughout the library:

* A row is **plausible** if its fleet, timestamps, passenger count, distance and amounts pass validation.
* Rows with the same **trip key** (fleet, both timestamps, both locations, total in cents) are
  duplicates, and **deduplication** keeps the top-ranked plausible row.
* A row is an **outlier** if its duration or speed is outside the limits.
* The **clean trips** are the deduplicated rows that are not outliers. A lower-ranked duplicate never
  replaces a top-ranked outlier.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from meterbook.functions.numbers import cents, round2
from meterbook.functions.times import date_of, parse_seconds
from meterbook.functions.trips import (
    duration_minutes,
    normalize_label,
    tip_rate,
    trip_speed,
)
from meterbook.operators.ingest import TIMESTAMP_COLUMNS
from meterbook.operators.projection import add_pushdown_barrier
from meterbook.schemas import CLEAN_STORED, CLEAN_TRIPS, FLEETS

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")
TRIP_KEY = ("taxi_type", *TIMESTAMP_COLUMNS, *ROUTE_KEY, "total_cents")

# Duplicates are ranked by these columns in order, descending. Duplicates that tie on all of them
# produce the same clean row, so the result does not depend on input order.
RANKING_COLUMNS = (
    "trip_id",
    "passenger_count",
    "trip_distance_miles",
    "payment_type_id",
    "fare_amount",
    "tip_amount",
)

# Pickup time comes first so the eight-byte sort prefix resolves nearly every comparison.
_TRIP_SORT_KEY = (*TIMESTAMP_COLUMNS, *ROUTE_KEY, "total_cents", "taxi_type")

# Maps each ranking column that cleaning rounds to the stored column holding its unrounded value.
_UNROUNDED_COLUMNS = {
    "trip_distance_miles": "reported_distance",
    "fare_amount": "reported_fare",
    "tip_amount": "reported_tip",
}


@dataclass(frozen=True)
class Limits:
    """Inclusive upper bounds for a clean trip."""

    passengers: int = 6
    miles: float = 80
    minutes: int = 180
    mph: float = 70


DEFAULT_LIMITS = Limits()


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        "taxi_type": normalize_label(F.col("taxi_type")),
        **{name: parse_seconds(F.col(name)) for name in TIMESTAMP_COLUMNS},
        "total_cents": F.when(
            _is_finite_at_least("total_amount", 0), cents("total_amount")
        ),
    }


def _is_finite_at_least(name: str, lower_bound: Column | float) -> Column:
    return (F.col(name) >= lower_bound) & (F.col(name) < math.inf)


def parse_history(history: DataFrame) -> DataFrame:
    """Parse timestamps, normalize fleet names and add ``total_cents`` where the total is valid."""
    return add_pushdown_barrier(
        history.withColumns(_typed_columns()), "taxi_type", *TIMESTAMP_COLUMNS
    )


def is_within_capacity(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check passenger count and distance, the plausibility rules that depend on ``limits``."""
    miles = F.col("trip_distance_miles")
    return (
        F.col("passenger_count").between(1, limits.passengers)
        & (miles > 0)
        & (miles <= limits.miles)
    )


@cache
def _has_plausible_values(limits: Limits) -> Column:
    return (
        is_within_capacity(limits)
        & _is_finite_at_least("fare_amount", 0)
        & _is_finite_at_least("tip_amount", 0)
        & _is_finite_at_least("tolls_amount", 0)
        & _is_finite_at_least("total_amount", F.col("fare_amount"))
    )


@cache
def is_plausible(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check whether a parsed row passes all plausibility rules. Null and non-finite values fail."""
    has_valid_time_order = F.col("dropoff_datetime") > F.col("pickup_datetime")
    return (
        has_valid_time_order
        & F.col("taxi_type").isin(*FLEETS)
        & _has_plausible_values(limits)
    )


def filter_plausible_rows(
    history: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return parsed plausible rows, keeping duplicates and lineage. Malformed timestamps fail the job."""
    # The value checks are pushed down to the scan, ahead of parsing. Timestamps of rejected rows are
    # still parsed, so that a corrupt table cannot go unnoticed.
    pickup, dropoff = (_typed_columns()[name] for name in TIMESTAMP_COLUMNS)
    prefiltered = history.filter(
        F.when(_has_plausible_values(limits), True).otherwise(pickup < dropoff)
    )
    return parse_history(prefiltered).filter(is_plausible(limits))


def trip_key_window() -> WindowSpec:
    """Return a window partitioned by trip key."""
    return Window.partitionBy(*_TRIP_SORT_KEY)


def deduplicate_trips(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Keep the top-ranked row for each trip key.

    Spark plans the row number filter as a window group limit on both sides of the shuffle, so each
    task emits one row per key regardless of the number of duplicates. Input already partitioned by
    ``partition_columns``, which must be derived from the key, is not shuffled again.
    """
    rank_window = Window.partitionBy(*_TRIP_SORT_KEY, *partition_columns).orderBy(
        *map(F.desc, RANKING_COLUMNS)
    )
    ranked = df.select(
        *TRIP_KEY, *RANKING_COLUMNS, F.row_number().over(rank_window).alias("place")
    )
    return ranked.filter(F.col("place") == 1).drop("place")


def group_by_trip_key(df: DataFrame, *extra_keys: Column | str) -> GroupedData:
    """Group parsed rows by trip key, for jobs that need to aggregate over all duplicates."""
    return df.groupBy(*_TRIP_SORT_KEY, *extra_keys)


def top_ranked_values(condition: Column | None = None) -> Column:
    """Aggregate to the top-ranked row's ranking values, optionally among rows matching ``condition``."""
    rank = F.struct(*RANKING_COLUMNS)
    return F.max(rank if condition is None else F.when(condition, rank))


@cache
def has_sound_duration(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check whether the duration is between one minute and the limit, inclusive."""
    return duration_minutes(*TIMESTAMP_COLUMNS).between(1, limits.minutes)


def is_within_outlier_limits(miles: Column, limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check whether a row with the given distance is within the duration and speed limits."""
    speed = trip_speed(round2(miles), duration_minutes(*TIMESTAMP_COLUMNS))
    return has_sound_duration(limits) & (speed <= limits.mph)


@cache
def _metric_columns(limits: Limits) -> dict[str, Column]:
    miles, fare, tip = map(round2, _UNROUNDED_COLUMNS)
    minutes = duration_minutes(*TIMESTAMP_COLUMNS)
    return {
        **{
            unrounded_name: F.col(name)
            for name, unrounded_name in _UNROUNDED_COLUMNS.items()
        },
        "trip_distance_miles": miles,
        "fare_amount": fare,
        "tip_amount": tip,
        "total_amount": F.col("total_cents") / 100,
        "passenger_count": F.col("passenger_count").cast("int"),
        "trip_date": date_of("pickup_datetime"),
        "trip_duration_minutes": minutes,
        "avg_speed_mph": round2(trip_speed(miles, minutes)),
        "tip_rate_pct": tip_rate(tip, fare),
        "is_outlier": ~is_within_outlier_limits(F.col("trip_distance_miles"), limits),
    }


def add_trip_metrics(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Round the values of deduplicated trips, derive date, duration, speed and tip rate, and flag outliers."""
    return trips.withColumns(_metric_columns(limits))


def drop_outliers(trips: DataFrame) -> DataFrame:
    """Drop trips flagged with ``is_outlier``."""
    return trips.filter(~F.col("is_outlier"))


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Keep trips with both locations known; ingestion stores a missing location as 0."""
    return trips.filter(
        (F.col("pickup_location_id") != 0) & (F.col("dropoff_location_id") != 0)
    )


def label_payments(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``payment_type_name``, null for codes missing from the lookup.

    No broadcast hint is used: Spark broadcasts the lookup if it turns out to be small, and
    otherwise falls back to a shuffle join that splits skewed partitions.
    """
    return trips.join(lookup, "payment_type_id", "left")


def build_unlabelled_trips(
    history: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build clean trips with their trip key and payment code, but without a payment label."""
    return drop_outliers(
        add_trip_metrics(
            deduplicate_trips(filter_plausible_rows(history, limits)), limits
        )
    )


def clean_trips(
    history: DataFrame, lookup: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build the clean trip table from the ingested table in a single shuffle."""
    return label_payments(build_unlabelled_trips(history, limits), lookup).select(
        *CLEAN_TRIPS.names
    )


def to_stored_trips(
    candidates: DataFrame,
    lookup: DataFrame,
    limits: Limits,
    num_partitions: int,
    buckets: Column,
) -> DataFrame:
    """Deduplicate plausible rows and convert them to the stored schema, keeping outliers.

    ``buckets`` holds the shuffle keys for a row's ``trip_date``, and the trip key's hash selects one. A single
    shuffle both co-locates duplicates and clusters the rows by day for writing.
    """
    with_date = candidates.select(
        *TRIP_KEY, *RANKING_COLUMNS, date_of("pickup_datetime").alias("trip_date")
    )
    bucket = F.get(buckets, F.pmod(F.xxhash64(*TRIP_KEY), F.size(buckets)).cast("int"))
    repartitioned = with_date.withColumn("bucket", bucket).repartition(
        num_partitions, "bucket"
    )
    with_metrics = add_trip_metrics(deduplicate_trips(repartitioned, "bucket"), limits)
    return label_payments(with_metrics, lookup).select(*CLEAN_STORED.names)


def union_with_stored_trips(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union new plausible rows with stored trips, restoring their unrounded values for deduplication.

    Keeping the top-ranked row is associative and idempotent, so neither batch boundaries nor
    replayed batches change the result.
    """
    unrounded = stored.withColumns(
        {
            name: F.col(unrounded_name)
            for name, unrounded_name in _UNROUNDED_COLUMNS.items()
        }
    )
    return unrounded.select(*TRIP_KEY, *RANKING_COLUMNS).union(
        new_rows.select(*TRIP_KEY, *RANKING_COLUMNS)
    )


def diff_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between two versions of the stored clean table.

    Inserts and updates carry the new values, and deletes carry the old ones. The remaining clean
    trip columns can be derived from the trip key and these values.
    """
    values = F.struct(
        "trip_id",
        "passenger_count",
        "trip_distance_miles",
        "payment_type_name",
        "fare_amount",
        "tip_amount",
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    old_trips = drop_outliers(before).select(*TRIP_KEY, values.alias("old"))
    new_trips = drop_outliers(after).select(*TRIP_KEY, values.alias("new"))
    return (
        old_trips.join(new_trips, list(_TRIP_SORT_KEY), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *TRIP_KEY,
            change_type.alias("change_type"),
            F.coalesce(new, old).alias("shown"),
        )
        .select(*TRIP_KEY, "change_type", "shown.*")
    )
