"""Run each type of data quality check on every table that declares it. Results are returned, not persisted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.datasets import DataCatalog
from meterbook.operators.report import compute_daily_metrics
from meterbook.quality import suites
from meterbook.quality.checks import evaluate


def _run_checks_by_name(
    spark: SparkSession, data_dir: str, check_name: str
) -> DataFrame:
    catalog = DataCatalog(spark, data_dir)
    suite_readers = (
        (suites.LOOKUP_SUITE, catalog.lookup),
        (suites.INGESTED_SUITE, catalog.history),
        (suites.CLEAN_SUITE, catalog.labelled_trips),
        (suites.REPORT_SUITE, lambda: compute_daily_metrics(catalog.labelled_trips())),
    )
    results = [
        evaluate(read_table(), checks).select(
            F.lit(suite.table_name).alias("table_name"), "*"
        )
        for suite, read_table in suite_readers
        if (checks := [check for check in suite.checks if check.name == check_name])
    ]
    return reduce(DataFrame.union, results)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls in each of the 18 required columns."""
    return _run_checks_by_name(spark, data_dir, "not_null")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate payment codes and duplicate clean trip IDs."""
    return _run_checks_by_name(spark, data_dir, "unique")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for unknown fleet names in the ingested table, the clean table and the report."""
    return _run_checks_by_name(spark, data_dir, "accepted_values")


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for negative values in each of the 24 columns that must be non-negative."""
    return _run_checks_by_name(spark, data_dir, "non_negative")


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for clean trips with a non-positive passenger count or duration."""
    return _run_checks_by_name(spark, data_dir, "positive")


def check_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for report rows with a card share above 100%."""
    return _run_checks_by_name(spark, data_dir, "max")


def no_unmapped_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for clean trips without a payment label."""
    return _run_checks_by_name(spark, data_dir, "no_unmapped_payment_type")


def no_outlier_speeds_over_70_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for clean trips above the speed threshold."""
    return _run_checks_by_name(spark, data_dir, "no_outlier_speeds_over_70_mph")


def no_trips_longer_than_3_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for clean trips above the duration threshold."""
    return _run_checks_by_name(spark, data_dir, "no_trips_longer_than_3_hours")


def report_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the report has at least one row."""
    return _run_checks_by_name(spark, data_dir, "report_not_empty")


def unique_day_taxi_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate (date, fleet) keys in the report."""
    return _run_checks_by_name(spark, data_dir, "unique_day_taxi_grain")


def card_plus_cash_not_above_total_trips(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Check for report rows where card plus cash trips exceed the total trip count."""
    return _run_checks_by_name(spark, data_dir, "card_plus_cash_not_above_total_trips")


def revenue_not_below_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for report rows where total revenue is below gross fares."""
    return _run_checks_by_name(spark, data_dir, "revenue_not_below_fare")
