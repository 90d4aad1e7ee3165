"""Tests for each audit on small synthetic inputs with hand-computed expected results.

The default trip is a yellow taxi paid by card, from location 100 to 200 on 2024-01-15 at 10:00: 2 passengers,
3 miles, 15 minutes, fare 20, tip 4 and total 24. It has trip ID 1 and was loaded on 2024-02-01 at 03:00.
"""

from datetime import timedelta
from math import inf, nan

from meterbook.audits import jobs
from tests.rows import DEFAULT_PICKUP, at, source_row
from tests.rows import ingested_row as trip

FIRST = "2024-02-01 03:00:00"
SECOND = "2024-02-02 03:00:00"
THIRD = "2024-02-03 03:00:00"
DAY = "2025-01-15 10:00:00"
SPEED_OUTLIER = {"trip_distance_miles": 50.0}


def test_misfiled_trips_counts_early_and_late_rows_including_duplicates(outcome):
    late_row = source_row(
        "2025-01-31 23:59:59", file_month="2025-02", total_amount=24.125
    )
    rows = [
        late_row,
        late_row,
        source_row("2025-02-01 00:00:00"),
        source_row("2025-04-01", file_month="2025-02"),
    ]
    assert outcome(jobs.misfiled_trips, yellow=[*rows, late_row | {"vendorid": 0}]) == [
        ("yellow", "2025-02", "2025-01", 1, 2, 48.26, 0.5),
        ("yellow", "2025-02", "2025-04", -2, 1, 24.0, 0.25),
    ]


def test_profile_treats_non_finite_values_as_missing_and_signed_zeros_as_equal(outcome):
    rows = [
        source_row(DAY, tip_amount=tip, tolls_amount=None)
        for tip in (None, nan, inf, 0.0, -0.0, -2.0, 6.0)
    ]
    profile = {
        row[2]: row[3:] for row in outcome(jobs.profile_raw_columns, yellow=rows)
    }
    assert len(profile) == 6
    assert profile["tip_amount"] == (7, 3, 2, 1, 3, -2.0, 6.0, 1.0)
    assert profile["tolls_amount"] == (7, 7, 0, 0, 0, None, None, None)


def test_reversal_cancels_at_most_one_charge_of_equal_amount(outcome):
    rows = [
        source_row(DAY, total_amount=total)
        for total in (24.0, -24.0, -24.004, -0.125, -0.004, 30.0)
    ]
    columns = ("total_cents", "reversal_count", "charge_count", "cancelled_cents")
    assert outcome(jobs.match_reversals, (), *columns, yellow=rows) == [
        (13, 1, 0, 0),
        (2400, 2, 1, 2400),
    ]


def test_net_revenue_deducts_reversed_trip_once(outcome):
    rows = [
        source_row(DAY, total_amount=total)
        for total in (24.0, 24.0, -24.0, -24.0, 30.0, -31.0)
    ]
    assert outcome(jobs.net_revenue_report, yellow=rows) == [
        ("2025-01-15", "yellow", 2, 1, 54.0, 30.0)
    ]


def test_vendor_scorecard_tolerates_total_mismatch_up_to_two_cents(outcome):
    rows = [source_row(DAY, total_amount=total) for total in (24.02, 24.03, nan)]
    rows += [source_row("2025-02-01 00:00:00", file_month="2025-01")]
    rows += [
        source_row(DAY, vendorid=None, tpep_pickup_datetime=None, file_month="2025-01")
    ]
    assert outcome(jobs.vendor_scorecard, yellow=rows) == [
        ("yellow", "2025-01", 0, 1, 1, 0, 0, 1.0),
        ("yellow", "2025-01", 1, 4, 1, 1, 1, 0.25),
    ]


def test_drift_assigns_boundary_to_upper_bucket_and_requires_previous_month(outcome):
    miles = {"01": (0.99, 1.0), "02": (1.0, 1.5, 1.99, 20.0), "04": (5.0,)}
    rows = [
        source_row(f"2025-{month}-15", trip_distance=distance)
        for month in miles
        for distance in miles[month]
    ]
    assert outcome(jobs.distance_drift, yellow=rows) == [
        ("yellow", 1, "2025-02", 4, 2, 0.5)
    ]


def test_cleaning_funnel_attributes_dropped_rows_to_first_failed_rule(outcome):
    rows = [
        trip(),
        trip(),
        trip(passenger_count=7),
        trip(seconds=59),
        trip(seconds=10_860),
        trip(taxi_type=None),
    ]
    rows += [
        trip(seconds=3600, trip_distance_miles=70.0),
        trip(seconds=3601, trip_distance_miles=70.01),
    ]
    assert outcome(jobs.cleaning_funnel, rows) == [
        ("other", "2024-01", 1, 1, 0, 0, 0, 0),
        ("yellow", "2024-01", 7, 1, 1, 2, 1, 2),
    ]


def test_duplicates_conflict_on_unrounded_values_but_not_on_ids_or_tolls(outcome):
    consistent = [
        trip(),
        trip(trip_id=2, tolls_amount=1.0, loaded_at=SECOND),
        trip(trip_id=3, passenger_count=0),
    ]
    conflicting = [
        trip(total_amount=30.0),
        trip(total_amount=30.0, trip_distance_miles=3.001),
    ]
    groups = outcome(
        jobs.duplicate_trip_groups, [*consistent, *conflicting, trip(total_amount=40.0)]
    )
    assert [row[5:] for row in groups] == [
        (2400, 2, 2, 2, 2, False),
        (3000, 2, 1, 1, 1, True),
    ]


def test_trip_lost_to_outlier_reports_top_ranked_valid_duplicate(outcome):
    lost_rows = [
        trip(trip_id=5, **SPEED_OUTLIER),
        trip(trip_id=5, trip_distance_miles=17.504),
        trip(trip_id=4),
    ]
    other_rows = [
        trip(total_amount=30.0, **SPEED_OUTLIER),
        trip(total_amount=40.0, trip_id=2),
        trip(total_amount=40.0, **SPEED_OUTLIER),
    ]
    assert [
        row[5:]
        for row in outcome(jobs.trips_lost_to_outlier_winner, lost_rows + other_rows)
    ] == [(2400, 5, 50.0, 5, 17.5)]


def test_id_collisions_include_only_distinct_clean_trips(outcome):
    rows = [
        trip(),
        trip("2024-06-01", taxi_type="green"),
        *[trip("2024-03-01", trip_id=2)] * 2,
    ]
    collisions = outcome(
        jobs.trip_id_collisions, [*rows, trip("2024-04-01", trip_id=2, **SPEED_OUTLIER)]
    )
    assert [(row[0], *row[6:]) for row in collisions] == [
        ("green", 1, 2),
        ("yellow", 1, 2),
    ]


def test_unmapped_codes_are_counted_after_deduplication_and_include_zero(outcome):
    rows = [
        trip(payment_type_id=8),
        trip(trip_id=2),
        trip("2024-02-02", payment_type_id=9),
    ]
    rows += [
        trip(day, payment_type_id=0) for day in ("2024-01-01", "2024-12-31 23:59:59")
    ]
    assert outcome(jobs.unmapped_payment_codes, rows) == [
        ("yellow", 0, 2, 48.0, "2024-01-01", "2024-12-31", 0.5),
        ("yellow", 9, 1, 24.0, "2024-02-02", "2024-02-02", 0.25),
    ]


def test_looser_thresholds_can_drop_trip_by_admitting_outlier_duplicate(outcome):
    rows = [
        trip(passenger_count=4),
        trip(trip_id=2, passenger_count=9, **SPEED_OUTLIER),
        trip(seconds=5460, total_amount=30.0),
    ]
    assert outcome(jobs.cleaning_threshold_sweep, rows) == [
        ("default", "yellow", "2024-01", 2, 6.0, 54.0),
        ("loose", "yellow", "2024-01", 1, 3.0, 30.0),
        ("strict", "yellow", "2024-01", 1, 3.0, 24.0),
    ]


def test_batches_with_same_load_time_both_count_trip_as_new(outcome):
    rows = [
        trip(),
        trip(),
        trip(source_url="mirror"),
        trip(loaded_at=SECOND),
        trip("2024-01-20", loaded_at=SECOND),
    ]
    assert outcome(
        jobs.load_batch_audit, [*rows, trip(passenger_count=0, loaded_at=THIRD)]
    ) == [
        (FIRST, "first.parquet", 2, "2024-01-15", "2024-01-15", 1, 1),
        (FIRST, "mirror", 1, "2024-01-15", "2024-01-15", 1, 1),
        (SECOND, "first.parquet", 2, "2024-01-15", "2024-01-20", 2, 1),
        (THIRD, "first.parquet", 1, "2024-01-15", "2024-01-15", 0, 0),
    ]


def test_reload_changes_compares_only_first_and_latest_loads(outcome):
    locations = {FIRST: (1, 2, 3), SECOND: (1, 9), THIRD: (2, 2, 4, 5)}
    rows = [
        trip(pickup_location_id=location, loaded_at=load)
        for load in locations
        for location in locations[load]
    ]
    rows += [
        trip(pickup_location_id=3, tip_amount=4.001, loaded_at=THIRD),
        trip("2024-01-16"),
    ]
    assert outcome(jobs.reload_changes, rows) == [
        ("yellow", "2024-01", "2024-01-15", FIRST, THIRD, 2, 1, 1, 1)
    ]


def test_restatements_report_increases_and_decreases_but_ignore_identical_reloads(
    outcome,
):
    initial = [trip(f"2024-01-0{day}") for day in (1, 2, 3)]
    reloaded = [
        initial[0],
        initial[1] | {"total_amount": 24.01},
        initial[2] | SPEED_OUTLIER,
    ]
    assert outcome(
        jobs.report_restatements,
        initial + [row | {"loaded_at": SECOND} for row in reloaded],
    ) == [
        ("2024-01-02", "yellow", FIRST, 1, 2, 24.0, 48.01, 24.01),
        ("2024-01-03", "yellow", FIRST, 1, 0, 24.0, 0.0, -24.0),
    ]


def test_load_lag_uses_earliest_load_across_duplicates(outcome):
    rows = [
        trip("2024-01-31 23:59:59"),
        trip("2024-01-31 00:00:00"),
        trip("2024-02-02"),
        trip(),
        trip(trip_id=2, loaded_at=THIRD),
    ]
    assert outcome(jobs.load_lag_report, rows) == [
        ("yellow", -1, 1, 0.25),
        ("yellow", 1, 2, 0.75),
        ("yellow", 17, 1, 1.0),
    ]


def test_volume_anomalies_require_four_weeks_of_history_and_exclude_boundary_values(
    outcome,
):
    weekly_counts = (4, 4, 4, 20, 6, 2, 7, 1)
    rows = [
        trip(at(DEFAULT_PICKUP) + timedelta(weeks=week, minutes=n))
        for week, count in enumerate(weekly_counts)
        for n in range(count)
    ]
    assert outcome(jobs.daily_volume_anomalies, rows) == [
        ("2024-02-26", "yellow", 7, 4.0, 1.75, "high"),
        ("2024-03-04", "yellow", 1, 4.0, 0.25, "low"),
    ]


def test_fare_outlier_must_strictly_exceed_route_limit(outcome):
    fares = (10.0, 10.0, 11.0, 11.0, 12.0, 12.0, 18.0, 18.01)
    rows = [trip(seconds=900 + n, fare_amount=fare) for n, fare in enumerate(fares)]
    rows += [row | {"pickup_location_id": 0} for row in rows]
    assert outcome(
        jobs.route_fare_outliers, rows, "fare_cents", "limit_cents", "route_trips"
    ) == [(1801, 1800, 8)]
