"""Tests for audit behavior not covered by the reference SQL: persisted output, custom settings and detection logic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from meterbook.audits import anomalies, cleaning, deliveries, jobs, speed_limits
from meterbook.datasets import DELIVERY_WINDOW
from meterbook.operators.clean import label_payments, build_unlabelled_trips
from meterbook.operators.ingest import normalize_schema
from meterbook.operators.sql import INGESTED_DELIVERIES
from meterbook.plans.maintenance import swap_labels
from meterbook.schemas import CARD, CASH, FLEETS, TRIP_FILE_SCHEMAS
from meterbook.steps.loading import add_lineage
from tests.rows import at, make_df, history, ingested_row, source_row
from tests.support import assert_matches_sql, collect_sorted_rows


def make_harmonized_df(spark, *rows):
    return normalize_schema(
        make_df(spark, rows, TRIP_FILE_SCHEMAS["yellow"]),
        "yellow",
        source_month=F.lit("2024-01"),
    )


def test_quarantine_preserves_rejected_rows_and_counts_reconcile(awkward, store):
    for _ in range(2):
        rejected_df = jobs.quarantine_rejected_rows(
            awkward.spark, awkward.path, DELIVERY_WINDOW, store.root
        )
    assert (
        rejected_df.count() + awkward.usable_deliveries().count()
        == awkward.deliveries().count()
    )
    for fleet in FLEETS:
        stored_df = awkward.spark.read.parquet(
            *store.table(f"quarantine_{fleet}", TRIP_FILE_SCHEMAS[fleet])
            .version()
            .folders
        )
        assert stored_df.dtypes == [
            *awkward.delivered(fleet).dtypes,
            ("reason", "string"),
        ]
        assert stored_df.drop("reason").exceptAll(awkward.delivered(fleet)).isEmpty()


def test_lineage_records_source_file_for_each_row(awkward):
    lineage_df = add_lineage(awkward.spark, awkward.path)
    files = collect_sorted_rows(
        lineage_df.select("taxi_type", "source_month", "source_url").distinct()
    )
    assert all(
        url == f"{fleet}_tripdata_{month}.parquet" for fleet, month, url in files
    )
    assert_matches_sql(
        lineage_df.drop("source_url", "loaded_at"), INGESTED_DELIVERIES, awkward.path
    )


def test_feed_gap_must_exceed_six_hours(spark):
    pickups = ("2024-03-10 00:00:00", "2024-03-10 06:00:00.9", "2024-03-10 12:00:01")
    gaps_df = deliveries.find_feed_gaps(
        make_harmonized_df(spark, *map(source_row, pickups))
    )
    assert collect_sorted_rows(gaps_df) == [
        (1, at("2024-03-10 06:00:00"), at("2024-03-10 12:00:01"), 21_601)
    ]


def test_distance_scale_distinguishes_kilometres_from_longer_routes(spark):
    def make_trips(vendor_id, dropoff_id, distance, count):
        return [
            source_row(
                vendorid=vendor_id, do_location_id=dropoff_id, trip_distance=distance
            )
        ] * count

    rows = [
        *make_trips(1, 1, 2.0, 9),
        *make_trips(1, 2, 10.0, 3),
        *make_trips(2, 1, 3.22, 4),
        *make_trips(3, 2, 10.0, 4),
    ]
    scale_df = deliveries.estimate_distance_scale(make_harmonized_df(spark, *rows))
    actual = collect_sorted_rows(
        scale_df, "vendor_id", "distance_factor", "looks_metric"
    )
    assert actual == [(1, 1, False), (2, 1.61, True), (3, 1, False)]


def test_payment_label_check_flags_only_swapped_labels(sample):
    def get_suspect_labels(lookup_df):
        audit_df = cleaning.check_payment_labels(
            label_payments(sample.trips(), lookup_df)
        )
        return collect_sorted_rows(audit_df.filter("suspect"), "payment_type_name")

    assert get_suspect_labels(sample.lookup()) == []
    assert get_suspect_labels(swap_labels(sample.lookup(), CASH, CARD)) == [
        (CASH,),
        (CARD,),
    ]


def test_missing_days_reports_absent_fleet_but_nothing_when_range_has_no_trips(spark):
    trips_df = build_unlabelled_trips(
        history(
            spark,
            ingested_row("2023-12-30 10:00:00"),
            ingested_row("2024-01-03 10:00:00"),
        )
    )
    assert collect_sorted_rows(anomalies.find_missing_days(trips_df)) == [
        ("green", date(2024, 1, 1), date(2024, 1, 3), 3),
        ("yellow", date(2024, 1, 1), date(2024, 1, 2), 2),
    ]
    assert anomalies.find_missing_days(trips_df, start=date(2024, 1, 4)).isEmpty()


def test_adaptive_limits_drop_only_speeds_beyond_three_standard_deviations(spark):
    def make_trips(hour, n_typical, n_outliers):
        miles = [3.1] * n_typical + [7.3] * n_outliers
        return [
            ingested_row(f"2024-01-15 {hour}:{i:02d}:00", trip_distance_miles=m)
            for i, m in enumerate(miles)
        ]

    limits_df = speed_limits.compute_adaptive_limits(
        history(
            spark, *make_trips(10, 9, 1), *make_trips(11, 10, 1), *make_trips(12, 7, 0)
        )
    )
    assert collect_sorted_rows(
        limits_df, "pickup_hour", "trip_count", "kept_count"
    ) == [(10, 10, 10), (11, 11, 10), (12, 7, 7)]
