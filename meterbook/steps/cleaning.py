"""Individual cleaning and reporting steps, each applied to the full trip history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.datasets import DataCatalog
from meterbook.functions import trips
from meterbook.operators import clean, report
from meterbook.operators.clean import TRIP_KEY
from meterbook.operators.ingest import LINEAGE_COLUMNS, TIMESTAMP_COLUMNS


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored fleet name with its normalized form."""
    fleet = F.col("taxi_type")
    return (
        DataCatalog(spark, data_dir)
        .history()
        .select(fleet, trips.normalize_label(fleet).alias("normalized"))
    )


def cast_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested rows with parsed timestamps, normalized fleet names and no lineage columns."""
    return clean.parse_history(DataCatalog(spark, data_dir).history()).drop(
        *LINEAGE_COLUMNS, "total_cents"
    )


def filter_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip key and ranking columns of the plausible rows."""
    return clean.filter_plausible_rows(DataCatalog(spark, data_dir).history()).select(
        *TRIP_KEY, *clean.RANKING_COLUMNS
    )


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked row for each trip key, including outliers."""
    return clean.deduplicate_trips(filter_plausible(spark, data_dir))


def _select_trip_metrics(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return clean.add_trip_metrics(filter_plausible(spark, data_dir)).select(*columns)


def trip_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plausible row's pickup timestamp and derived trip date."""
    return _select_trip_metrics(spark, data_dir, "pickup_datetime", "trip_date")


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plausible row's timestamps and duration, counted in minute boundaries crossed."""
    return _select_trip_metrics(
        spark, data_dir, *TIMESTAMP_COLUMNS, "trip_duration_minutes"
    )


def round2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plausible row's distance and fare, before and after rounding."""
    return _select_trip_metrics(
        spark,
        data_dir,
        "reported_distance",
        "trip_distance_miles",
        "reported_fare",
        "fare_amount",
    )


def trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plausible row's distance, duration and speed. Speed is null when the duration is zero."""
    return _select_trip_metrics(
        spark, data_dir, "trip_distance_miles", "trip_duration_minutes", "avg_speed_mph"
    )


def tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plausible row's tip, fare and tip rate."""
    return _select_trip_metrics(
        spark, data_dir, "tip_amount", "fare_amount", "tip_rate_pct"
    )


def enrich_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated trip's payment code and label. The label is null for unmapped codes."""
    labelled_df = clean.label_payments(
        dedup_trips(spark, data_dir), DataCatalog(spark, data_dir).lookup()
    )
    return labelled_df.select(*TRIP_KEY, "payment_type_id", "payment_type_name")


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, duration and speed of deduplicated trips within both outlier thresholds."""
    return (
        DataCatalog(spark, data_dir)
        .trips()
        .select(*TRIP_KEY, "trip_duration_minutes", "avg_speed_mph")
    )


def _aggregate_daily_metrics(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    return report.compute_daily_metrics(
        DataCatalog(spark, data_dir).labelled_trips(), metrics
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passengers, distance, total and average duration, fares, tips and revenue per day and fleet."""
    volume_metrics = (
        "trip_count",
        "total_passengers",
        "total_distance_miles",
        "total_minutes",
        "avg_trip_duration_minutes",
    )
    return _aggregate_daily_metrics(
        spark,
        data_dir,
        *volume_metrics,
        "gross_fare_amount",
        "total_tip_amount",
        "total_revenue_amount",
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cash and card trips, and sum card tips and fares, per day and fleet."""
    return _aggregate_daily_metrics(
        spark,
        data_dir,
        "cash_trip_count",
        "card_trip_count",
        "card_tip_amount",
        "card_fare_amount",
    )


def blended_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average speed as total miles divided by total hours per day and fleet."""
    return _aggregate_daily_metrics(spark, data_dir, "avg_speed_mph")


def card_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card tips as a percentage of card fares per day and fleet."""
    return _aggregate_daily_metrics(spark, data_dir, "tip_rate_pct_card")


def card_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card trips as a percentage of all trips per day and fleet."""
    return _aggregate_daily_metrics(spark, data_dir, "card_trip_share_pct")


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report sorted by day and fleet, without persisting or validating it."""
    return report.daily_report(DataCatalog(spark, data_dir).labelled_trips())
