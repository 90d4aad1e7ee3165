"""Anomaly detection: missing report days, unusual trip volumes and fare outliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import cents
from meterbook.operators.clean import ROUTE_KEY, TRIP_KEY, filter_known_routes
from meterbook.operators.joins import join_summary
from meterbook.operators.percentiles import exact_percentiles
from meterbook.operators.report import REPORT_KEY
from meterbook.schemas import FLEETS
from meterbook.session import checkpoint, materialize

SCHEDULE_START = date(2024, 1, 1)


def find_missing_days(df: DataFrame, start: date = SCHEDULE_START) -> DataFrame:
    """Find each fleet's date ranges with no trips, from ``start`` to the latest trip date across all fleets.

    ``df`` may contain clean trips or report rows. Each returned range is a window to backfill.
    """
    trip_date = F.col("trip_date")
    observed_dates = checkpoint(
        df.filter(trip_date >= start).select(*REPORT_KEY).distinct()
    )
    # Add a sentinel date on each side of the expected range so leading and trailing gaps are detected too.
    sentinel_dates = (
        observed_dates.agg(F.max(trip_date).alias("latest"))
        .select(
            F.explode(
                F.array(F.date_sub(F.lit(start), 1), F.date_add("latest", 1))
            ).alias("trip_date")
        )
        .withColumn("taxi_type", F.explode(F.lit(list(FLEETS))))
    )
    next_date = F.lead(trip_date).over(
        Window.partitionBy("taxi_type").orderBy(trip_date)
    )
    return (
        observed_dates.unionByName(sentinel_dates)
        .select(
            "taxi_type",
            F.date_add(trip_date, 1).alias("start_date"),
            F.date_sub(next_date, 1).alias("end_date"),
        )
        .withColumn("day_count", F.datediff("end_date", "start_date") + 1)
        .filter(F.col("day_count") > 0)
    )


def find_volume_anomalies(
    report: DataFrame,
    lookback_weeks: int = 8,
    min_weeks: int = 4,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Find report days whose trip count is far from the trailing median for the same fleet and weekday."""
    lookback_window = (
        Window.partitionBy("taxi_type", F.weekday("trip_date"))
        .orderBy(F.unix_date("trip_date"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    trip_count = F.col("trip_count")
    baseline = F.col("baseline_trips")
    median = F.when(
        F.count("*").over(lookback_window) >= min_weeks,
        F.percentile(trip_count, 0.5).over(lookback_window),
    )
    direction = F.when(trip_count < min_ratio * baseline, "low").when(
        trip_count > max_ratio * baseline, "high"
    )
    return (
        report.select(*REPORT_KEY, trip_count, median.alias("baseline_trips"))
        .withColumns({"ratio": trip_count / baseline, "direction": direction})
        .dropna(subset="direction")
    )


def find_fare_outliers(trips: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find trips whose fare exceeds ``Q3 + iqr_multiplier * IQR`` for their fleet and route.

    Quartiles are computed from a histogram and joined back to avoid skew on high-volume routes.
    """
    group_cols = ["taxi_type", *ROUTE_KEY]
    fares = materialize(
        filter_known_routes(trips).select(
            *TRIP_KEY, cents("fare_amount").alias("fare_cents")
        ),
        "fares",
    )
    thresholds = exact_percentiles(fares, group_cols, "fare_cents", (25, 75)).select(
        *group_cols,
        F.try_add(
            "p75", F.try_multiply(F.lit(iqr_multiplier), F.col("p75") - F.col("p25"))
        ).alias("limit_cents"),
        F.col("n").alias("route_trips"),
    )
    return (
        join_summary(fares, thresholds, group_cols)
        .filter(F.col("fare_cents") > F.col("limit_cents"))
        .select(*TRIP_KEY, "fare_cents", "limit_cents", "route_trips")
    )
