"""Approximate percentiles, distinct counts and frequent routes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from meterbook.operators.clean import ROUTE_KEY, filter_known_routes
from meterbook.schemas import BIGINT, STRING, schema
from meterbook.session import checkpoint

MONTHLY_SKETCH_SCHEMA = schema(
    source_month=STRING, row_count=BIGINT, trip_ids=BinaryType(), routes=BinaryType()
)

MEASURES = ("trip_duration_minutes", "avg_speed_mph", "total_amount")

# 2**14 registers take about 8 KB and give a relative standard error of 0.8%.
_LOG2_REGISTERS = 14


def compute_location_percentiles(
    trips_df: DataFrame,
    measures: Sequence[str] = MEASURES,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per pickup location and measure, with a relative rank error of at most ``rank_error``.

    Tasks shuffle fixed-size sketches instead of raw values, so skewed locations add no extra cost.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    percentile_aggs = [
        F.percentile_approx(
            F.col(name).cast("double"), quantiles, int(1 / rank_error)
        ).alias(name)
        for name in measures
    ]
    id_columns = ["pickup_location_id", "trip_count"]
    return (
        trips_df.groupBy("pickup_location_id")
        .agg(F.count("*").alias("trip_count"), *percentile_aggs)
        .unpivot(id_columns, list(measures), "measure_name", "estimates")
        .select(
            "pickup_location_id",
            "measure_name",
            "trip_count",
            *(
                F.col("estimates")[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def build_monthly_sketches(history_df: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of trip IDs and routes for each source month."""
    return history_df.groupBy("source_month").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("trip_id", _LOG2_REGISTERS).alias("trip_ids"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), _LOG2_REGISTERS).alias("routes"),
    )


def estimate_distinct(sketches_df: DataFrame, *group_by: Column | str) -> DataFrame:
    """Merge monthly sketches into row counts and distinct trip ID and route estimates, without scanning history."""
    return sketches_df.groupBy(*group_by).agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("trip_ids")).alias("approx_trip_ids"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
    )


def find_frequent_routes(trips_df: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the routes whose share of all trips with known locations is at least ``min_support``.

    The counts are exact, although an approximation would be acceptable: route cardinality does not
    grow with trip volume, so per-route counts are already a small, mergeable summary.
    """
    counts_df = checkpoint(
        filter_known_routes(trips_df)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("approx_trip_count"))
    )
    with_total_df = counts_df.withColumn(
        "all_trips", counts_df.agg(F.sum("approx_trip_count")).scalar()
    )
    return with_total_df.filter(
        F.col("approx_trip_count") / F.col("all_trips") >= min_support
    )
