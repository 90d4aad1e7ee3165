"""Report metrics at time granularities other than daily."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import exact_sum, sum_hundredths
from meterbook.functions.times import (
    SECONDS_PER_DAY,
    clock_seconds,
    from_clock_seconds,
    month_start,
    format_month,
)
from meterbook.operators.report import REPORT_KEY, get_metric_exprs, totals

ALL = "all"


def period_rollup(trips_df: DataFrame) -> DataFrame:
    """Roll up metrics for labelled trips by month, quarter, year and all time, per fleet and overall.

    Trips are aggregated once, by month; only that small aggregate is exploded into the coarser groups.
    """
    monthly_df = totals(
        trips_df,
        month_start("trip_date").alias("month"),
        F.col("taxi_type").alias("fleet"),
    )
    year = F.substring(format_month("month"), 1, len("YYYY"))
    periods = F.array(
        format_month("month"),
        F.concat_ws("-Q", year, F.quarter("month")),
        year,
        F.lit(ALL),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in monthly_df.columns
        if name not in ("month", "fleet")
    ]
    return (
        monthly_df.withColumn("report_period", F.explode(periods))
        .withColumn("taxi_type", F.explode(F.array("fleet", F.lit(ALL))))
        .groupBy("report_period", "taxi_type")
        .agg(*sum_exprs)
        .select("report_period", "taxi_type", *get_metric_exprs())
    )


def hour_of_week(trips_df: DataFrame) -> DataFrame:
    """Compute metrics for labelled trips by fleet, weekday (Monday is 1) and pickup hour."""
    time_cols = {
        "iso_weekday": F.weekday("trip_date") + 1,
        "pickup_hour": F.hour("pickup_datetime"),
    }
    return totals(trips_df.withColumns(time_cols), "taxi_type", *time_cols).select(
        "taxi_type", *time_cols, *get_metric_exprs()
    )


def rolling_week(report_df: DataFrame) -> DataFrame:
    """Compute rolling seven-day totals, week-over-week growth and month-to-date revenue for each report row.

    Window frames span calendar days, not rows, so a day without trips counts as 0.
    """
    date_window = Window.partitionBy("taxi_type").orderBy(F.unix_date("trip_date"))
    current_week_window = date_window.rangeBetween(-6, 0)
    previous_week_window = date_window.rangeBetween(-13, -7)
    month_to_date_window = Window.partitionBy(
        "taxi_type", month_start("trip_date")
    ).orderBy("trip_date")
    revenue_cents = sum_hundredths(F.col("total_revenue_amount"))
    trips_7d = F.sum("trip_count").over(current_week_window)
    trips_previous_7d = F.coalesce(
        F.sum("trip_count").over(previous_week_window), F.lit(0)
    )
    return report_df.select(
        *REPORT_KEY,
        trips_7d.alias("trips_7d"),
        (revenue_cents.over(current_week_window) / 100).alias("revenue_7d"),
        trips_previous_7d.alias("trips_previous_7d"),
        F.try_divide(100 * (trips_7d - trips_previous_7d), trips_previous_7d).alias(
            "growth_pct"
        ),
        (revenue_cents.over(month_to_date_window) / 100).alias("revenue_month_to_date"),
    )


def year_over_year(trips_df: DataFrame, year: int) -> DataFrame:
    """Compare trip counts and revenue for ``year`` with the previous year, per fleet and month."""
    previous_year = year - 1

    def is_in_year(target_year: int) -> Column:
        return F.year("trip_date") == target_year

    return (
        trips_df.filter(is_in_year(previous_year) | is_in_year(year))
        .groupBy("taxi_type", F.month("trip_date").alias("month_number"))
        .agg(
            *(
                F.count_if(is_in_year(y)).alias(f"trips_{y}")
                for y in (previous_year, year)
            ),
            *(
                exact_sum(
                    F.when(is_in_year(y), F.col("total_amount")).otherwise(0)
                ).alias(f"revenue_{y}")
                for y in (previous_year, year)
            ),
        )
        .withColumn(
            "trip_ratio", F.try_divide(f"trips_{year}", f"trips_{previous_year}")
        )
        .withColumn(
            "revenue_ratio", F.try_divide(f"revenue_{year}", f"revenue_{previous_year}")
        )
    )


def peak_concurrency(trips_df: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per fleet and day, a lower bound on fleet size.

    Trips are split at midnight so that days are independent, and start and end events are netted
    per second. Each day's running sum therefore covers at most 86,401 rows, regardless of trip volume.
    """
    start = clock_seconds("pickup_datetime")
    end = clock_seconds("dropoff_datetime")
    days_spanned = F.sequence(
        F.floor(start / SECONDS_PER_DAY), F.floor((end - 1) / SECONDS_PER_DAY)
    )
    day_start = F.col("day") * SECONDS_PER_DAY
    start_event = F.struct(
        F.greatest(start - day_start, F.lit(0)).alias("second"),
        F.lit(1).alias("change"),
    )
    end_event = F.struct(
        F.least(end - day_start, F.lit(SECONDS_PER_DAY)).alias("second"),
        F.lit(-1).alias("change"),
    )
    cumulative_window = (
        Window.partitionBy("day", "taxi_type")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    concurrency_df = (
        trips_df.withColumn("day", F.explode(days_spanned))
        .select("taxi_type", "day", F.inline(F.array(start_event, end_event)))
        .groupBy("day", "taxi_type", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("under_way", F.sum("change").over(cumulative_window))
    )
    peaks_df = concurrency_df.groupBy("day", "taxi_type").agg(
        F.max(F.struct("under_way", (-F.col("second")).alias("earliness"))).alias(
            "peak"
        ),
        F.sum(-F.col("change") * F.col("second")).alias("occupied_seconds"),
    )
    return peaks_df.select(
        "taxi_type",
        F.date_from_unix_date("day").alias("service_date"),
        F.col("peak.under_way").alias("peak_trips"),
        from_clock_seconds(day_start - F.col("peak.earliness")).alias("peak_at"),
        "occupied_seconds",
    )
