"""Report jobs for the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbook.arguments import DateWindow
from meterbook.datasets import DELIVERY_WINDOW, DataCatalog
from meterbook.operators.clean import build_unlabelled_trips
from meterbook.operators.report import compute_daily_metrics
from meterbook.reports import distributions, locations, periods


def period_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily report metrics by month, quarter, year and all time."""
    return periods.period_rollup(DataCatalog(spark, data_dir).labelled_trips())


def hour_of_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily report metrics by weekday and hour to show demand peaks and congestion."""
    return periods.hour_of_week(DataCatalog(spark, data_dir).labelled_trips())


def rolling_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day totals, week-over-week growth and month-to-date revenue per day and fleet."""
    report_df = compute_daily_metrics(
        DataCatalog(spark, data_dir).trips(), ["trip_count", "total_revenue_amount"]
    )
    return periods.rolling_week(report_df)


def year_over_year_report(
    spark: SparkSession, data_dir: str, year: int = DELIVERY_WINDOW.end.year
) -> DataFrame:
    """Compare the deliveries for ``year`` with the previous year's history, cleaning both as one table."""
    catalog = DataCatalog(spark, data_dir)
    combined_df = catalog.history().unionByName(
        catalog.ingested_deliveries(DateWindow.year(year))
    )
    return periods.year_over_year(build_unlabelled_trips(combined_df), year)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per fleet and day."""
    return periods.peak_concurrency(DataCatalog(spark, data_dir).trips())


def pickup_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup locations by monthly revenue."""
    return locations.pickup_locations(DataCatalog(spark, data_dir).trips())


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count per fleet and month."""
    return locations.top_routes(DataCatalog(spark, data_dir).trips())


def location_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals and departures per location and hour of day."""
    return locations.net_flow(DataCatalog(spark, data_dir).trips())


def tip_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tip rate distribution for each fleet and payment method."""
    return distributions.tip_rate_bands(DataCatalog(spark, data_dir).labelled_trips())


def trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly percentiles of duration, distance, speed and amount."""
    return distributions.monthly_percentiles(DataCatalog(spark, data_dir).trips())
