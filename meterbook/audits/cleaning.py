"""Cleaning audits: rows dropped by each rule and causes of failed checks on the clean table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import exact_sum, round2
from meterbook.functions.times import month_start, format_month
from meterbook.operators import clean
from meterbook.operators.clean import DEFAULT_LIMITS, RANKING_COLUMNS, TRIP_KEY, Limits
from meterbook.operators.joins import join_summary
from meterbook.schemas import CARD, CASH, FLEETS
from meterbook.session import materialize

SWEEP_SETTINGS = {
    "strict": Limits(passengers=4, miles=40, minutes=90, mph=50),
    "default": DEFAULT_LIMITS,
    "loose": Limits(passengers=9, miles=150, minutes=360, mph=90),
}


def build_cleaning_funnel(
    history: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count ingested rows per fleet and pickup month, attributing each dropped row to the first rule it fails."""
    fleet = F.col("taxi_type")
    is_plausible = F.col("plausible")
    rows = clean.parse_history(history).withColumn(
        "plausible", clean.is_plausible(limits)
    )
    trips = clean.group_by_trip_key(rows).agg(
        F.count("*").alias("copies"),
        F.count_if(is_plausible).alias("plausible_copies"),
        clean.top_ranked_values(is_plausible)["trip_distance_miles"].alias("miles"),
    )
    has_plausible_row = F.col("plausible_copies") > 0
    has_valid_duration = clean.has_sound_duration(limits)
    within_limits = clean.is_within_outlier_limits(F.col("miles"), limits)
    return (
        trips.groupBy(
            F.when(fleet.isin(*FLEETS), fleet).otherwise("other").alias("taxi_type"),
            month_start("pickup_datetime").alias("trip_month"),
        )
        .agg(
            F.sum("copies").alias("input_rows"),
            F.sum(F.col("copies") - F.col("plausible_copies")).alias(
                "implausible_rows"
            ),
            (F.sum("plausible_copies") - F.count_if(has_plausible_row)).alias(
                "duplicate_rows"
            ),
            F.count_if(has_plausible_row & ~has_valid_duration).alias(
                "duration_outliers"
            ),
            F.count_if(has_plausible_row & has_valid_duration & ~within_limits).alias(
                "speed_outliers"
            ),
            F.count_if(has_plausible_row & within_limits).alias("clean_rows"),
        )
        .withColumn("trip_month", format_month("trip_month"))
    )


def find_duplicate_groups(
    history: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find trips with more than one plausible row and flag those with conflicting values.

    Exact distinct counts multiply the rows to shuffle, so the input is first filtered to
    candidate duplicates using a count per key hash.
    """
    rows = clean.filter_plausible_rows(history, limits).withColumn(
        "key_hash", F.xxhash64(*TRIP_KEY)
    )
    duplicate_hashes = (
        rows.groupBy("key_hash").count().filter(F.col("count") > 1).drop("count")
    )
    has_conflict = reduce(
        or_,
        (F.min(name) != F.max(name) for name in RANKING_COLUMNS if name != "trip_id"),
    )
    agg_exprs = {
        "row_count": F.count("*"),
        "id_count": F.count_distinct("trip_id"),
        "load_count": F.count_distinct("loaded_at"),
        "winner_trip_id": F.max("trip_id"),
        "conflicting": has_conflict,
    }
    return (
        clean.group_by_trip_key(
            join_summary(rows, duplicate_hashes, "key_hash", "semi")
        )
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .filter(F.col("row_count") > 1)
        .select(*TRIP_KEY, *agg_exprs)
    )


def find_trips_lost_in_dedup(
    history: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return trips dropped because an outlier outranked a valid duplicate, with the top-ranked valid row."""
    # Duplicates share their timestamps, so a trip with an invalid duration has no valid duplicate.
    rows = clean.filter_plausible_rows(history, limits).filter(
        clean.has_sound_duration(limits)
    )
    rows = rows.withColumn(
        "sound", clean.is_within_outlier_limits(F.col("trip_distance_miles"), limits)
    )
    return (
        clean.group_by_trip_key(rows)
        .agg(
            clean.top_ranked_values(~F.col("sound")).alias("winner"),
            clean.top_ranked_values(F.col("sound")).alias("fallback"),
        )
        .filter(F.col("winner") > F.col("fallback"))
        .select(
            *TRIP_KEY,
            F.col("winner.trip_id").alias("winner_trip_id"),
            round2("winner.trip_distance_miles").alias("winner_distance_miles"),
            F.col("fallback.trip_id").alias("fallback_trip_id"),
            round2("fallback.trip_distance_miles").alias("fallback_distance_miles"),
        )
    )


def find_id_collisions(trips: DataFrame) -> DataFrame:
    """Find clean trips that share a ``trip_id`` and therefore fail the uniqueness check.

    Aggregates and joins back because a window would send all trips with the same id to one task.
    """
    trips = materialize(trips.select(*TRIP_KEY, "trip_id"), "trips")
    duplicate_ids = (
        trips.groupBy("trip_id")
        .agg(F.count("*").alias("trips_with_id"))
        .filter("trips_with_id > 1")
    )
    return join_summary(trips, duplicate_ids, "trip_id").select(
        *TRIP_KEY, "trip_id", "trips_with_id"
    )


def find_unmapped_codes(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find payment codes in clean trips that are missing from the lookup, with their trip counts and revenue."""
    fleet_trip_count = F.sum("trip_count").over(Window.partitionBy("taxi_type"))
    code_stats = trips.groupBy("taxi_type", "payment_type_id").agg(
        F.count("*").alias("trip_count"),
        exact_sum(F.col("total_amount")).alias("total_revenue_amount"),
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
    )
    code_shares = code_stats.withColumn(
        "share_of_fleet", F.col("trip_count") / fleet_trip_count
    )
    return code_shares.join(lookup, "payment_type_id", "anti").select(
        *code_shares.columns
    )


def check_payment_labels(trips: DataFrame) -> DataFrame:
    """Compute the share of tipped trips per payment code and flag codes where it contradicts the label.

    Meters record card tips but rarely cash tips. A mostly tipped cash code or a mostly untipped card
    code suggests the two labels are swapped in the lookup, which no data quality check detects.
    """
    label = F.col("payment_type_name")
    tipped_share = F.col("tipped_share")
    return (
        trips.filter(F.col("fare_amount") > 0)
        .groupBy("payment_type_id", label)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg((F.col("tip_amount") > 0).cast("int")).alias("tipped_share"),
        )
        .withColumn(
            "suspect",
            F.when(label == CASH, tipped_share > 0.5)
            .when(label == CARD, tipped_share < 0.5)
            .otherwise(False),
        )
    )


def sweep_thresholds(
    history: DataFrame, settings: Mapping[str, Limits] = SWEEP_SETTINGS
) -> DataFrame:
    """Compute monthly trip count, distance and revenue for each named set of cleaning limits.

    Plausibility filtering and deduplication are evaluated per setting, but all settings share one shuffle.
    """
    max_limits = Limits(*map(max, zip(*map(astuple, settings.values()))))
    settings_by_alias = {
        f"setting_{i}": setting for i, setting in enumerate(settings.items())
    }
    rows = clean.filter_plausible_rows(history, max_limits)
    deduplicated = clean.group_by_trip_key(rows).agg(
        *(
            clean.top_ranked_values(clean.is_within_capacity(limits))[
                "trip_distance_miles"
            ].alias(alias)
            for alias, (_, limits) in settings_by_alias.items()
        )
    )
    result_structs = [
        F.struct(
            F.lit(name).alias("setting"),
            F.when(
                clean.is_within_outlier_limits(F.col(alias), limits), round2(alias)
            ).alias("miles"),
        )
        for alias, (name, limits) in settings_by_alias.items()
    ]
    return (
        deduplicated.select(*TRIP_KEY, F.inline(F.array(*result_structs)))
        .filter(F.col("miles").isNotNull())
        .groupBy(
            "setting", "taxi_type", month_start("pickup_datetime").alias("trip_month")
        )
        .agg(
            F.count("*").alias("trip_count"),
            exact_sum(F.col("miles")).alias("total_distance_miles"),
            exact_sum(F.col("total_cents") / 100).alias("total_revenue_amount"),
        )
        .withColumn("trip_month", format_month("trip_month"))
    )
