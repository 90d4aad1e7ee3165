"""Entry points that run audits on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.arguments import DateWindow
from meterbook.audits import (
    anomalies,
    cleaning,
    deliveries,
    loads,
    near_duplicates,
    speed_limits,
)
from meterbook.datasets import DELIVERY_WINDOW, DataCatalog
from meterbook.functions.numbers import coerce_numeric
from meterbook.operators.clean import build_unlabelled_trips
from meterbook.operators.report import compute_daily_metrics
from meterbook.plans import quarantine
from meterbook.schemas import DOUBLE, FLEETS
from meterbook.sources.store import Store


def quarantine_rejected_rows(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DELIVERY_WINDOW,
    store_dir: str | None = None,
) -> DataFrame:
    """Quarantine every source row that ingestion rejects, with its rejection reason."""
    catalog = DataCatalog(spark, data_dir)
    deliveries_by_fleet = {fleet: catalog.delivered(fleet) for fleet in FLEETS}
    return quarantine.set_aside(
        Store.open(spark, store_dir), deliveries_by_fleet, window
    )


def misfiled_trips(
    spark: SparkSession, data_dir: str, window: DateWindow = DELIVERY_WINDOW
) -> DataFrame:
    """Count valid rows delivered in another month's file."""
    return deliveries.find_misfiled_rows(
        DataCatalog(spark, data_dir).usable_deliveries(window)
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measure columns of each source file."""
    return deliveries.profile_columns(
        DataCatalog(spark, data_dir).raw_deliveries(), ("taxi_type", "file_month")
    )


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals (negative totals) to the charges they cancel."""
    return deliveries.match_reversals(DataCatalog(spark, data_dir).deliveries())


def net_revenue_report(
    spark: SparkSession, data_dir: str, window: DateWindow = DELIVERY_WINDOW
) -> DataFrame:
    """Report daily revenue of the delivered trips, both gross and net of reversals."""
    catalog = DataCatalog(spark, data_dir)
    return deliveries.compute_net_revenue(
        build_unlabelled_trips(catalog.ingested_deliveries(window)),
        catalog.deliveries(),
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per meter vendor and source file."""
    surcharge = coerce_numeric(F.col("surcharge_amount"), DOUBLE)
    return deliveries.build_vendor_scorecard(
        DataCatalog(spark, data_dir).deliveries(surcharge_amount=surcharge)
    )


def vendor_feed_gaps(
    spark: SparkSession, data_dir: str, window: DateWindow = DELIVERY_WINDOW
) -> DataFrame:
    """Find gaps of more than six hours in which a vendor reported no trips."""
    return deliveries.find_feed_gaps(
        DataCatalog(spark, data_dir).usable_deliveries(window)
    )


def distance_drift(
    spark: SparkSession, data_dir: str, window: DateWindow = DELIVERY_WINDOW
) -> DataFrame:
    """Measure month-over-month drift in each vendor's trip distance distribution."""
    return deliveries.compute_distance_drift(
        DataCatalog(spark, data_dir).usable_deliveries(window)
    )


def vendor_distance_scale(
    spark: SparkSession, data_dir: str, window: DateWindow = DELIVERY_WINDOW
) -> DataFrame:
    """Estimate the distance scale factor per vendor and file to detect distances reported in kilometres."""
    return deliveries.estimate_distance_scale(
        DataCatalog(spark, data_dir).usable_deliveries(window)
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingested rows that each cleaning rule removes."""
    return cleaning.build_cleaning_funnel(DataCatalog(spark, data_dir).history())


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that were ingested more than once."""
    return cleaning.find_duplicate_groups(DataCatalog(spark, data_dir).history())


def trips_lost_to_outlier_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips dropped during cleaning because an outlier outranked a valid duplicate."""
    return cleaning.find_trips_lost_in_dedup(DataCatalog(spark, data_dir).history())


def trip_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct clean trips that share a ``trip_id``."""
    return cleaning.find_id_collisions(DataCatalog(spark, data_dir).trips())


def unmapped_payment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment codes in use that are missing from the lookup table."""
    catalog = DataCatalog(spark, data_dir)
    return cleaning.find_unmapped_codes(catalog.trips(), catalog.lookup())


def audit_payment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lookup table's cash and card labels against each code's share of tipped trips."""
    return cleaning.check_payment_labels(DataCatalog(spark, data_dir).labelled_trips())


def cleaning_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly totals under strict, default and loose cleaning limits."""
    return cleaning.sweep_thresholds(DataCatalog(spark, data_dir).history())


def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct trips and new trips in each load batch."""
    return loads.audit_load_batches(DataCatalog(spark, data_dir).history())


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips added, deleted and updated upstream for each reloaded day."""
    return loads.compare_reloads(DataCatalog(spark, data_dir).history())


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days whose metrics changed after they were first reported."""
    return loads.find_restatements(DataCatalog(spark, data_dir).history())


def load_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of ingestion lag in days."""
    return loads.compute_arrival_lags(DataCatalog(spark, data_dir).history())


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the days missing from the report into backfill windows."""
    return anomalies.find_missing_days(DataCatalog(spark, data_dir).trips())


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days whose trip count is far from the trailing median for the same weekday."""
    return anomalies.find_volume_anomalies(
        compute_daily_metrics(DataCatalog(spark, data_dir).trips(), ["trip_count"])
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose fare is a high outlier for their route."""
    return anomalies.find_fare_outliers(DataCatalog(spark, data_dir).trips())


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate clean trips whose timestamps differ by a few seconds."""
    return near_duplicates.cluster_near_duplicates(DataCatalog(spark, data_dir).trips())


def adaptive_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a speed limit for each fleet and hour of the day."""
    return speed_limits.compute_adaptive_limits(DataCatalog(spark, data_dir).history())
