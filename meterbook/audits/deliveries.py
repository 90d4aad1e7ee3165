"""Source file audits: misfiled rows, reversals and per-vendor data quality.

Every audit aggregates before shuffling, so a dominant vendor or file does not cause data skew.
Window functions run only over those aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import (
    cents,
    exact_sum,
    is_finite,
    round2,
    signed_cents,
    whole_number,
)
from meterbook.functions.times import (
    SECONDS_PER_HOUR,
    clock_seconds,
    format_seconds,
    from_clock_seconds,
    parse_month,
    month_index,
    month_start,
    format_month,
    parse_seconds,
    nullify_out_of_range_timestamp,
)
from meterbook.operators import ingest
from meterbook.operators.clean import ROUTE_KEY, TRIP_KEY, filter_known_routes
from meterbook.operators.joins import join_summary
from meterbook.operators.percentiles import exact_percentiles
from meterbook.operators.report import REPORT_KEY

MEASURE_COLUMNS = ("passenger_count", "trip_distance", *ingest.AMOUNT_COLUMNS)
CHARGE_COLUMNS = ("fare_amount", "tip_amount", "tolls_amount", "surcharge_amount")
DISTANCE_BIN_EDGES_MILES = (1, 2, 3, 5, 10, 20)
KILOMETRES_PER_MILE = 1.609344


def find_misfiled_rows(valid_rows: DataFrame) -> DataFrame:
    """Summarize valid rows delivered in another month's file, which daily and monthly runs never load."""
    file_key = ("taxi_type", "source_month")
    months_late = month_index(parse_month("source_month")) - month_index("month")
    return (
        valid_rows.groupBy(*file_key, month_start("pickup_datetime").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            (F.sum(signed_cents("total_amount")) / 100).alias("total_amount"),
        )
        .select(
            *file_key,
            format_month("month").alias("trip_month"),
            months_late.alias("months_late"),
            "row_count",
            "total_amount",
            (
                F.col("row_count")
                / F.sum("row_count").over(Window.partitionBy(*file_key))
            ).alias("share_of_file"),
        )
        .filter(F.col("months_late") != 0)
    )


def profile_columns(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Profile numeric columns per group: missing, zero, negative and distinct counts, plus min, max and mean.

    Counting rows per distinct value first gives exact distinct counts in the same single scan.
    """
    finite_cols = [
        F.when(is_finite(name), F.col(name) + 0.0).alias(name) for name in columns
    ]
    value, frequency = F.col("value"), F.col("count")
    unpivoted = df.select(*group_cols, *finite_cols).unpivot(
        list(group_cols), list(columns), "column_name", "value"
    )
    return (
        unpivoted.groupBy(*group_cols, "column_name", "value")
        .count()
        .groupBy(*group_cols, "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias(
                "missing_count"
            ),
            F.sum(F.when(value == 0, frequency).otherwise(0)).alias("zero_count"),
            F.sum(F.when(value < 0, frequency).otherwise(0)).alias("negative_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (
                F.sum(value * frequency) / F.sum(F.when(value.isNotNull(), frequency))
            ).alias("mean_value"),
        )
    )


def _with_reversal_key(deliveries: DataFrame) -> DataFrame:
    """Return charge and refund rows with the trip key normalized so that a reversal matches its charge."""
    key_exprs = {
        "total_cents": cents(F.abs("total_amount")),
        **{name: whole_number(F.col(name)) for name in ROUTE_KEY},
    }
    return (
        deliveries.filter(ingest.has_both_timestamps())
        .withColumns(key_exprs)
        .filter(F.col("total_cents") > 0)
    )


def match_reversals(deliveries: DataFrame) -> DataFrame:
    """Match reversals (negative totals) to their charges. Ingestion keeps only the charges, overstating revenue.

    Each reversal cancels at most one charge, so counting both per trip key avoids pairing individual rows.
    ``cancelled_cents`` is null on bigint overflow.
    """
    total = F.col("total_amount")
    cancelled_cents = F.try_multiply(
        "total_cents", F.least("reversal_count", "charge_count")
    )
    return (
        _with_reversal_key(deliveries)
        .groupBy(*TRIP_KEY)
        .agg(
            F.count_if(total < 0).alias("reversal_count"),
            F.count_if(total > 0).alias("charge_count"),
        )
        .filter(F.col("reversal_count") > 0)
        .withColumn("cancelled_cents", cancelled_cents)
    )


def compute_net_revenue(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute daily revenue of clean trips, both gross and net of reversals in ``deliveries``.

    Reversals are joined on the trip key, which has second precision, and cancel a trip at most once.
    """
    truncated_timestamps = {
        name: parse_seconds(format_seconds(nullify_out_of_range_timestamp(F.col(name))))
        for name in ingest.TIMESTAMP_COLUMNS
    }
    reversals = (
        _with_reversal_key(deliveries)
        .filter(F.col("total_amount") < 0)
        .withColumns(truncated_timestamps)
    )
    cancelled_keys = (
        reversals.select(*TRIP_KEY).distinct().withColumn("cancelled", F.lit(True))
    )
    return (
        trips.join(cancelled_keys, list(TRIP_KEY), "left")
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            F.count("cancelled").alias("cancelled_trips"),
            exact_sum(F.col("total_amount")).alias("total_revenue_amount"),
            exact_sum(
                F.when(F.col("cancelled"), 0).otherwise(F.col("total_amount"))
            ).alias("net_revenue_amount"),
        )
    )


def build_vendor_scorecard(
    deliveries: DataFrame, tolerance_cents: int = 2
) -> DataFrame:
    """Count rows per file and vendor that are invalid, misfiled or whose charges do not sum to the total.

    ``deliveries`` must have the normalized schema plus a finite or null ``surcharge_amount``.
    """
    is_invalid = ~F.coalesce(ingest.passes(ingest.validity_tests()), F.lit(False))
    is_misfiled = month_start("pickup_datetime") != parse_month("source_month")
    discrepancy_cents = signed_cents("total_amount") - reduce(
        add, map(signed_cents, CHARGE_COLUMNS)
    )
    return (
        deliveries.groupBy(
            "taxi_type",
            F.col("source_month").alias("file_month"),
            whole_number(F.col("vendor_id")).alias("vendor_id"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_invalid).alias("invalid_count"),
            F.count_if(is_misfiled).alias("misfiled_count"),
            F.count_if(F.abs(discrepancy_cents) > tolerance_cents).alias(
                "mismatch_count"
            ),
        )
        .withColumn("invalid_share", F.col("invalid_count") / F.col("row_count"))
    )


def find_feed_gaps(
    valid_rows: DataFrame, threshold_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find long gaps between a vendor's consecutive pickups, which may indicate data loss.

    A gap over ``threshold_seconds`` cannot fit in a time bucket of that size, so only each bucket's first
    and last pickup are needed: four rows per vendor and day by default, regardless of trip volume.
    """
    pickup_seconds = F.col("second")
    buckets = (
        valid_rows.withColumns(
            {
                "vendor_id": whole_number(F.col("vendor_id")),
                "second": clock_seconds("pickup_datetime"),
            }
        )
        .groupBy("vendor_id", F.floor(pickup_seconds / threshold_seconds))
        .agg(F.min(pickup_seconds).alias("first"), F.max(pickup_seconds).alias("last"))
    )
    return (
        buckets.withColumn(
            "previous",
            F.lag("last").over(Window.partitionBy("vendor_id").orderBy("first")),
        )
        .select(
            "vendor_id",
            from_clock_seconds(F.col("previous")).alias("gap_start"),
            from_clock_seconds(F.col("first")).alias("gap_end"),
            (F.col("first") - F.col("previous")).alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") > threshold_seconds)
    )


def compute_distance_drift(
    valid_rows: DataFrame, bin_edges: Sequence[float] = DISTANCE_BIN_EDGES_MILES
) -> DataFrame:
    """Compute month-over-month drift in each vendor's binned trip distance distribution.

    Drift is the total variation distance, from 0 to 1. It detects unit changes, which data quality checks miss.
    """
    bin_index = reduce(
        add, ((F.col("trip_distance_miles") >= edge).cast("int") for edge in bin_edges)
    )
    bin_shares = F.array(
        *(
            F.count_if(F.col("band") == i) / F.count("*")
            for i in range(len(bin_edges) + 1)
        )
    )
    vendor_window = Window.partitionBy("taxi_type", "vendor_id").orderBy("month")
    abs_diffs = F.zip_with(
        "shares", "previous.shares", lambda current, previous: F.abs(current - previous)
    )
    return (
        valid_rows.withColumns(
            {"band": bin_index, "vendor_id": whole_number(F.col("vendor_id"))}
        )
        .groupBy("taxi_type", "vendor_id", "source_month")
        .agg(F.count("*").alias("row_count"), bin_shares.alias("shares"))
        .withColumn("month", month_index(parse_month("source_month")))
        .withColumn(
            "previous",
            F.lag(F.struct("month", "row_count", "shares")).over(vendor_window),
        )
        .filter(F.col("previous.month") == F.col("month") - 1)
        .select(
            "taxi_type",
            "vendor_id",
            "source_month",
            "row_count",
            F.col("previous.row_count").alias("previous_row_count"),
            F.least(
                F.aggregate(abs_diffs, F.lit(0.0), lambda acc, x: acc + x) / 2,
                F.lit(1.0),
            ).alias("drift"),
        )
    )


def estimate_distance_scale(valid_rows: DataFrame) -> DataFrame:
    """Compute the median ratio of trip distance to route median distance, per file and vendor.

    While :func:`compute_distance_drift` detects a shift, this estimates the scale factor and is also
    robust to changes in a vendor's route mix. A factor near 1.6 indicates kilometres.
    """
    id_exprs = {name: whole_number(F.col(name)) for name in ("vendor_id", *ROUTE_KEY)}
    rows = filter_known_routes(
        valid_rows.withColumns(id_exprs | {"miles": round2("trip_distance_miles")})
    ).filter("miles > 0")
    route_medians = exact_percentiles(rows, ROUTE_KEY, "miles", [50]).select(
        *ROUTE_KEY, F.col("p50").alias("usual_miles")
    )
    ratios = join_summary(rows, route_medians, list(ROUTE_KEY)).withColumn(
        "ratio", round2(F.col("miles") / F.col("usual_miles"))
    )
    return (
        exact_percentiles(
            ratios, ("taxi_type", "source_month", "vendor_id"), "ratio", [50]
        )
        .withColumnsRenamed({"n": "row_count", "p50": "distance_factor"})
        .withColumn(
            "looks_metric",
            F.abs(F.col("distance_factor") / KILOMETRES_PER_MILE - 1) < 0.15,
        )
    )
