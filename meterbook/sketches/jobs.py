"""Jobs that compute approximate statistics over the trip history in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.datasets import HISTORY_CUTOFF, DataCatalog
from meterbook.sketches import bloom, summaries
from meterbook.sources.store import Store


def approx_location_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of duration, speed and amount for each pickup location."""
    return summaries.compute_location_percentiles(DataCatalog(spark, data_dir).trips())


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store sketches per source month and estimate distinct trip IDs and routes, per month and overall."""
    table = Store.open(spark, store_dir).table(
        "month_sketches", summaries.MONTHLY_SKETCH_SCHEMA
    )
    table.replace(
        summaries.build_monthly_sketches(DataCatalog(spark, data_dir).history())
    )
    sketches_df = table.read()
    overall_df = summaries.estimate_distinct(sketches_df).withColumn(
        "source_month", F.lit("all")
    )
    return summaries.estimate_distinct(sketches_df, "source_month").unionByName(
        overall_df
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of trips."""
    return summaries.find_frequent_routes(DataCatalog(spark, data_dir).trips())


def approx_already_loaded(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = HISTORY_CUTOFF,
    store_dir: str | None = None,
) -> DataFrame:
    """Store a Bloom filter of trip IDs loaded before ``cutoff`` and estimate each later load's overlap with it."""
    history_df = DataCatalog(spark, data_dir).history()
    store = Store.open(spark, store_dir)
    is_before_cutoff = F.col("loaded_at") < cutoff
    bloom.write_bloom_filter(store, history_df.filter(is_before_cutoff))
    return bloom.count_probable_duplicates(store, history_df.filter(~is_before_cutoff))
