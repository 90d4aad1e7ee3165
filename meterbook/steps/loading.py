"""Individual ingestion steps, each applied to all source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.arguments import DateWindow
from meterbook.datasets import DELIVERY_WINDOW, HISTORY_CUTOFF, DataCatalog
from meterbook.functions import numbers, times
from meterbook.operators import ingest
from meterbook.schemas import STRING, TIME_COLUMNS
from meterbook.sources.monthly import source_file_name_col


def scan_window(
    spark: SparkSession, data_dir: str, window: DateWindow = DELIVERY_WINDOW
) -> DataFrame:
    """Read raw yellow taxi rows with a pickup in the window. The filter is pushed down to the Parquet scan."""
    pickup_column, _ = TIME_COLUMNS["yellow"]
    return (
        DataCatalog(spark, data_dir)
        .delivered("yellow")
        .filter(window.holds(F.col(pickup_column)))
    )


def resolve_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text source's two vendor columns and the one selected by alias resolution."""
    raw_df = DataCatalog(spark, data_dir).delivered_text()
    resolved_field = ingest.resolve_column(
        raw_df.schema, ingest.NUMERIC_COLUMN_ALIASES["vendor_id"]
    )
    return raw_df.select(
        "vendorid", "vendor_id", F.col(resolved_field.name).alias("resolved")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw fare string in the text source with its parsed numeric value."""
    raw_df = (
        DataCatalog(spark, data_dir)
        .delivered_text()
        .select(F.col("fare_amount").alias("spelling"))
    )
    return raw_df.withColumn(
        "parsed", numbers.coerce_numeric(F.col("spelling"), STRING)
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw pickup string in the text source with its parsed timestamp."""
    raw_df = (
        DataCatalog(spark, data_dir)
        .delivered_text()
        .select(F.col("tpep_pickup_datetime").alias("spelling"))
    )
    return raw_df.withColumn(
        "parsed", times.coerce_timestamp(F.col("spelling"), STRING)
    )


def harmonize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the common column names and types to the text source, whose schema differs the most."""
    raw_df = DataCatalog(spark, data_dir).delivered_text()
    return ingest.normalize_schema(raw_df, "yellow", source_month=F.col("file_month"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the normalized rows of both fleets."""
    return DataCatalog(spark, data_dir).deliveries()


def drop_missing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized rows that have both pickup and dropoff timestamps."""
    return union_sources(spark, data_dir).filter(ingest.has_both_timestamps())


def filter_window(
    spark: SparkSession, data_dir: str, window: DateWindow = DELIVERY_WINDOW
) -> DataFrame:
    """Return the normalized rows with a pickup in the window, regardless of source file."""
    return union_sources(spark, data_dir).filter(window.holds(F.col("pickup_datetime")))


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized rows that pass validation."""
    return union_sources(spark, data_dir).filter(ingest.passes(ingest.validity_tests()))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized rows with missing numeric values set to 0, and IDs and counts as integers."""
    return ingest.fill_defaults(union_sources(spark, data_dir))


def format_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source pickup timestamp with the formatted string stored in the ingested table."""
    pickup = F.col("pickup_datetime")
    return union_sources(spark, data_dir).select(
        pickup, times.format_seconds(pickup).alias("stored_as")
    )


def trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable row's trip ID with the eight values it is derived from."""
    excluded_columns = (
        "passenger_count",
        "trip_distance_miles",
        "payment_type_id",
        "tip_amount",
        "tolls_amount",
    )
    return (
        DataCatalog(spark, data_dir)
        .ingested_deliveries()
        .drop(*excluded_columns, *ingest.LINEAGE_COLUMNS)
    )


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable rows with their source month, source file name and load timestamp."""
    usable_df = DataCatalog(spark, data_dir).usable_deliveries()
    return ingest.to_ingested(
        usable_df, source_file_name_col(), F.lit(times.format_utc_now())
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested table through a store."""
    return DataCatalog(spark, data_dir).new_store().ingested.read()


def append_table(
    spark: SparkSession, data_dir: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Build an ingested table in two appends: rows loaded before ``cutoff``, then the rest."""
    catalog = DataCatalog(spark, data_dir)
    is_before_cutoff = F.col("loaded_at") < cutoff
    table = catalog.new_store(with_history=False).ingested
    table.append(catalog.history().filter(is_before_cutoff))
    table.append(catalog.history().filter(~is_before_cutoff))
    return table.read()


def replace_table(
    spark: SparkSession, data_dir: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Overwrite an ingested table with its rows loaded at or after ``cutoff``, as a retention job would."""
    table = DataCatalog(spark, data_dir).new_store().ingested
    table.replace(table.read().filter(F.col("loaded_at") >= cutoff))
    return table.read()
