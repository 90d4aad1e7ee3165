"""Distributions of trip tip rates, durations, distances, speeds and amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import exact_sum
from meterbook.functions.times import month_start, format_month
from meterbook.operators.percentiles import exact_percentiles

MEASURES = (
    "trip_duration_minutes",
    "trip_distance_miles",
    "avg_speed_mph",
    "total_amount",
)
PERCENTILES = (25, 50, 75, 90, 99)


def tip_rate_bands(
    trips_df: DataFrame, band_width: int = 5, top_band_start: int = 50
) -> DataFrame:
    """Count labelled trips by tip rate band, fleet and payment method. The top band has no upper bound."""
    band_start = F.least(
        F.floor(F.col("tip_rate_pct") / band_width) * band_width, F.lit(top_band_start)
    ).cast("int")
    payment_label = F.coalesce("payment_type_name", F.lit("unmapped"))
    trips_per_method = F.sum("trip_count").over(
        Window.partitionBy("taxi_type", "payment_label")
    )
    return (
        trips_df.groupBy(
            "taxi_type",
            payment_label.alias("payment_label"),
            band_start.alias("band_from"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.col("tip_amount") == 0).alias("untipped_count"),
            exact_sum(F.col("tip_amount")).alias("total_tip_amount"),
        )
        .withColumn("trip_share", F.col("trip_count") / trips_per_method)
    )


def monthly_percentiles(
    trips_df: DataFrame,
    measures: Sequence[str] = MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute exact percentiles per fleet, month and measure, without interpolation."""
    group_cols = ["taxi_type", "trip_month"]
    unpivoted_df = trips_df.withColumn("trip_month", month_start("trip_date")).unpivot(
        group_cols,
        [F.col(name).cast("double").alias(name) for name in measures],
        "measure_name",
        "value",
    )
    return (
        exact_percentiles(
            unpivoted_df, [*group_cols, "measure_name"], "value", percentiles
        )
        .withColumnRenamed("n", "trip_count")
        .withColumn("trip_month", format_month("trip_month"))
    )
