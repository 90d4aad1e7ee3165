"""Load history audits: batch statistics, reload changes, restatements and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.times import (
    clock_seconds,
    date_of,
    format_seconds,
    from_clock_seconds,
    parse_seconds,
)
from meterbook.operators import clean
from meterbook.operators.clean import DEFAULT_LIMITS, RANKING_COLUMNS, TRIP_KEY, Limits
from meterbook.operators.joins import join_summary
from meterbook.operators.report import REPORT_KEY

LOAD_KEY = ["loaded_at", "source_url"]


def audit_load_batches(
    history: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the row count, pickup date range, distinct trip count and new trip count for each load."""
    pickup_date = date_of("pickup_datetime")
    load_stats = history.groupBy(*LOAD_KEY).agg(
        F.count("*").alias("row_count"),
        F.min(pickup_date).alias("first_date"),
        F.max(pickup_date).alias("last_date"),
    )
    # Deduplicate first so each window partition has at most one row per load, however many duplicates exist.
    trip_loads = (
        clean.filter_plausible_rows(history, limits)
        .select(*TRIP_KEY, *LOAD_KEY)
        .distinct()
    )
    is_new = F.rank().over(clean.trip_key_window().orderBy("loaded_at")) == 1
    trip_counts = (
        trip_loads.withColumn("is_new", is_new)
        .groupBy(*LOAD_KEY)
        .agg(
            F.count("*").alias("trip_keys"), F.count_if("is_new").alias("new_trip_keys")
        )
    )
    return load_stats.join(trip_counts, LOAD_KEY, "left").fillna(
        0, ["trip_keys", "new_trip_keys"]
    )


def compare_reloads(history: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compare the first and latest loads of each reloaded file and pickup date.

    Reloaded days are identified first so that only their rows are shuffled by trip key.
    """
    day_key = ["taxi_type", "source_month", "trip_date"]
    reload_key = [*day_key, "first_loaded_at", "last_loaded_at"]
    rows = clean.filter_plausible_rows(history, limits).withColumn(
        "trip_date", date_of("pickup_datetime")
    )
    reloaded_days = (
        rows.select(*day_key, "loaded_at")
        .distinct()
        .groupBy(*day_key)
        .agg(
            F.count("*").alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("loads") > 1)
    )
    is_first_load = F.col("loaded_at") == F.col("first_loaded_at")
    is_last_load = F.col("loaded_at") == F.col("last_loaded_at")
    first_version = F.col("first")
    last_version = F.col("last")
    return (
        clean.group_by_trip_key(
            join_summary(rows, reloaded_days, day_key).filter(
                is_first_load | is_last_load
            ),
            *reload_key[1:],
        )
        .agg(
            clean.top_ranked_values(is_first_load).alias("first"),
            clean.top_ranked_values(is_last_load).alias("last"),
        )
        .groupBy(*reload_key)
        .agg(
            F.count_if(first_version.isNull()).alias("added"),
            F.count_if(last_version.isNull()).alias("withdrawn"),
            F.count_if(first_version != last_version).alias("corrected"),
            F.count_if(first_version == last_version).alias("unchanged"),
        )
    )


def find_restatements(history: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Find days whose trip count or revenue has changed since their first load.

    A trip is in its day's first load if and only if that is also the trip's own first load. One shuffle
    therefore finds each trip's first and final top-ranked rows, and the day's first load is then
    selected from a few aggregate rows per day.
    """
    rows = clean.filter_plausible_rows(history, limits)
    rows = rows.withColumn(
        "earliness", -clock_seconds(parse_seconds(F.col("loaded_at")))
    )
    trips = clean.group_by_trip_key(rows).agg(
        F.max(F.struct("earliness", *RANKING_COLUMNS)).alias("first"),
        clean.top_ranked_values().alias("final"),
    )
    agg_exprs = []
    for version in ("first", "final"):
        within_limits = clean.is_within_outlier_limits(
            F.col(f"{version}.trip_distance_miles"), limits
        )
        revenue = F.sum(F.when(within_limits, F.col("total_cents")).otherwise(0.0))
        agg_exprs += [
            F.count_if(within_limits).alias(f"{version}_trips"),
            revenue.alias(f"{version}_cents"),
        ]
    totals_by_arrival = trips.groupBy(
        date_of("pickup_datetime").alias("trip_date"),
        "taxi_type",
        (-F.col("first.earliness")).alias("arrival"),
    ).agg(*agg_exprs)
    daily_totals = totals_by_arrival.groupBy(*REPORT_KEY).agg(
        F.min("arrival").alias("arrival"),
        F.min_by("first_trips", "arrival").alias("first_trip_count"),
        F.sum("final_trips").alias("final_trip_count"),
        F.min_by("first_cents", "arrival").alias("first_cents"),
        F.sum("final_cents").alias("final_cents"),
    )
    return daily_totals.filter(
        "first_trip_count != final_trip_count OR first_cents != final_cents"
    ).select(
        *REPORT_KEY,
        format_seconds(from_clock_seconds(F.col("arrival"))).alias("first_loaded_at"),
        "first_trip_count",
        "final_trip_count",
        (F.col("first_cents") / 100).alias("first_revenue"),
        (F.col("final_cents") / 100).alias("final_revenue"),
        ((F.col("final_cents") - F.col("first_cents")) / 100).alias("revenue_change"),
    )


def compute_arrival_lags(
    history: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count clean trips by days from pickup to first load, to help size the lookback window for reruns."""
    rows = clean.filter_plausible_rows(history, limits).withColumn(
        "load_date", date_of("loaded_at")
    )
    trips = clean.group_by_trip_key(rows).agg(
        clean.top_ranked_values().alias("winner"), F.min("load_date").alias("arrived")
    )
    fleet_window = Window.partitionBy("taxi_type")
    cumulative_share = F.sum("trip_count").over(
        fleet_window.orderBy("lag_days")
    ) / F.sum("trip_count").over(fleet_window)
    return (
        trips.filter(
            clean.is_within_outlier_limits(F.col("winner.trip_distance_miles"), limits)
        )
        .groupBy(
            "taxi_type",
            F.datediff("arrived", date_of("pickup_datetime")).alias("lag_days"),
        )
        .agg(F.count("*").alias("trip_count"))
        .withColumn("cumulative_share", cumulative_share)
    )
