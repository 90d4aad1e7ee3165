"""The twelve daily report metrics, for any grouping of clean trips.

Metrics are derived from additive totals, which support map-side aggregation and roll up losslessly
to a coarser grain. A ratio is always a ratio of sums, never a mean of ratios.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.numbers import round2, sum_hundredths
from meterbook.functions.trips import tip_rate
from meterbook.schemas import CARD, CASH, DAILY_REPORT

REPORT_KEY = ("trip_date", "taxi_type")
METRIC_COLUMNS = tuple(name for name in DAILY_REPORT.names if name not in REPORT_KEY)


@cache
def _volume_aggregates() -> tuple[Column, ...]:
    return (
        F.count("*").alias("trip_count"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_duration_minutes").alias("minutes"),
        sum_hundredths(F.col("trip_distance_miles")).alias("centimiles"),
        sum_hundredths(F.col("fare_amount")).alias("fare_cents"),
        sum_hundredths(F.col("tip_amount")).alias("tip_cents"),
        sum_hundredths(F.col("total_amount")).alias("revenue_cents"),
    )


@cache
def _payment_aggregates() -> tuple[Column, ...]:
    is_card = F.col("payment_type_name") == CARD
    return (
        F.count_if(F.col("payment_type_name") == CASH).alias("cash_trips"),
        F.count_if(is_card).alias("card_trips"),
        sum_hundredths(F.when(is_card, F.col("fare_amount")).otherwise(0)).alias(
            "card_fare_cents"
        ),
        sum_hundredths(F.when(is_card, F.col("tip_amount")).otherwise(0)).alias(
            "card_tip_cents"
        ),
    )


@cache
def _metric_exprs() -> dict[str, Column]:
    trip_count = F.col("trip_count")
    minutes = F.col("minutes")
    miles = F.col("centimiles") / 100
    return {
        "trip_count": trip_count,
        "total_passengers": F.col("passengers"),
        "total_distance_miles": miles,
        "avg_trip_duration_minutes": round2(minutes / trip_count),
        "avg_speed_mph": round2(F.try_divide(miles, minutes) * 60),
        "gross_fare_amount": F.col("fare_cents") / 100,
        "total_tip_amount": F.col("tip_cents") / 100,
        "tip_rate_pct_card": tip_rate(
            F.col("card_tip_cents") / 100, F.col("card_fare_cents") / 100
        ),
        "total_revenue_amount": F.col("revenue_cents") / 100,
        "cash_trip_count": F.col("cash_trips"),
        "card_trip_count": F.col("card_trips"),
        "card_trip_share_pct": round2(100 * F.col("card_trips") / trip_count),
        # Underlying sums for the ratios; not included in the daily report.
        "total_minutes": minutes,
        "card_tip_amount": F.col("card_tip_cents") / 100,
        "card_fare_amount": F.col("card_fare_cents") / 100,
    }


def totals(trips: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute additive totals per group, including payment totals if the trips have payment labels."""
    payment_aggs = _payment_aggregates() if "payment_type_name" in trips.columns else ()
    return trips.groupBy(*group_cols).agg(*_volume_aggregates(), *payment_aggs)


def get_metric_exprs(metrics: Sequence[str] = METRIC_COLUMNS) -> list[Column]:
    """Return the given metrics as expressions over the output of :func:`totals`."""
    return [_metric_exprs()[name].alias(name) for name in metrics]


def compute_daily_metrics(
    trips: DataFrame, metrics: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Compute the given metrics for each day and fleet with trips. The result is unsorted."""
    return totals(trips, *REPORT_KEY).select(*REPORT_KEY, *get_metric_exprs(metrics))


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a report by day, then fleet."""
    return report.orderBy(*REPORT_KEY)


def daily_report(trips: DataFrame) -> DataFrame:
    """Aggregate labelled trips into volume, speed, revenue, tip and payment metrics by day and fleet."""
    return sort_report(compute_daily_metrics(trips))


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with a ``change_type`` of 'insert', 'update' or 'same' relative to ``before``."""
    old = F.col("old")
    change_type = (
        F.when(old.isNull(), "insert")
        .when(old == F.struct(*METRIC_COLUMNS), "same")
        .otherwise("update")
    )
    previous_metrics = before.select(
        *REPORT_KEY, F.struct(*METRIC_COLUMNS).alias("old")
    )
    return after.join(previous_metrics, list(REPORT_KEY), "left").select(
        *DAILY_REPORT.names, change_type.alias("change_type")
    )
