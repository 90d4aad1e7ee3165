"""Reports by location and route.

Trips are aggregated map-side before ranking to avoid data skew. A hot key, such as an airport with
a third of all pickups, is reduced to one row like any other location before a window function runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import sum_hundredths
from meterbook.functions.times import month_start, format_month
from meterbook.operators.clean import ROUTE_KEY, filter_known_routes
from meterbook.operators.report import get_metric_exprs, totals


def pickup_locations(trips_df: DataFrame) -> DataFrame:
    """Rank pickup locations by monthly revenue, including revenue share and the green fleet's share of trips."""
    revenue_cents = F.col("revenue_cents")
    month_window = Window.partitionBy("month")
    location_totals_df = trips_df.groupBy(
        month_start("trip_date").alias("month"), "pickup_location_id"
    ).agg(
        F.count("*").alias("trip_count"),
        F.count_if(F.col("taxi_type") == "green").alias("green_trips"),
        sum_hundredths(F.col("total_amount")).alias("revenue_cents"),
    )
    return location_totals_df.select(
        format_month("month").alias("trip_month"),
        "pickup_location_id",
        "trip_count",
        (revenue_cents / 100).alias("total_revenue_amount"),
        (F.col("green_trips") / F.col("trip_count")).alias("green_share"),
        F.coalesce(
            F.try_divide(revenue_cents, F.sum(revenue_cents).over(month_window)),
            F.lit(0.0),
        ).alias("revenue_share"),
        F.rank().over(month_window.orderBy(revenue_cents.desc())).alias("revenue_rank"),
    )


def top_routes(trips_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top routes by trip count per fleet and month, breaking ties by ascending location IDs."""
    rank_window = Window.partitionBy("taxi_type", "month").orderBy(
        F.desc("trip_count"), *ROUTE_KEY
    )
    metric_exprs = get_metric_exprs(
        [
            "trip_count",
            "avg_trip_duration_minutes",
            "avg_speed_mph",
            "total_revenue_amount",
        ]
    )
    return (
        totals(
            filter_known_routes(trips_df),
            "taxi_type",
            month_start("trip_date").alias("month"),
            *ROUTE_KEY,
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
        .select(
            "taxi_type",
            format_month("month").alias("trip_month"),
            "route_rank",
            *ROUTE_KEY,
            *metric_exprs,
        )
    )


def net_flow(trips_df: DataFrame) -> DataFrame:
    """Compute net arrivals per location and hour to show taxi surpluses and shortages over the day."""
    event_structs = [
        F.struct(
            F.col(f"{event_type}_location_id").alias("location_id"),
            F.hour(f"{event_type}_datetime").alias("hour_of_day"),
            F.lit(event_type == "dropoff").alias("arrives"),
        )
        for event_type in ("pickup", "dropoff")
    ]
    cumulative_window = Window.partitionBy("location_id").orderBy("hour_of_day")
    return (
        trips_df.select(F.inline(F.array(*event_structs)))
        .filter(F.col("location_id") != 0)
        .groupBy("location_id", "hour_of_day")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_arrivals", F.col("arrivals") - F.col("departures"))
        .withColumn("cumulative_net", F.sum("net_arrivals").over(cumulative_window))
    )
