"""Test each report on a few synthetic trips against hand-computed results.

The default trip is a yellow taxi paid by card, from location 100 to 200 on Monday 2024-01-15 at 10:00,
with 2 passengers, 3 miles, 15 minutes, a fare of 20, a tip of 4 and a total of 24.
"""

from meterbook.reports import jobs
from tests.rows import ingested_row as trip
from tests.rows import source_row

ZERO_AMOUNTS = {"fare_amount": 0.0, "tip_amount": 0.0, "total_amount": 0.0}


def test_period_rollup_uses_ratios_of_sums_and_splits_at_quarter_boundary(outcome):
    trips = [
        trip("2024-03-31 23:59:59"),
        trip("2024-04-01 00:00:00", 2700, taxi_type="green", payment_type_id=1),
    ]
    columns = (
        "report_period",
        "taxi_type",
        "trip_count",
        "avg_speed_mph",
        "tip_rate_pct_card",
    )
    q1_metrics = (1, 12.0, 20.0)
    q2_metrics = (1, 4.0, 0.0)
    total_metrics = (2, 6.0, 20.0)
    assert outcome(jobs.period_rollup_report, trips, *columns) == sorted(
        [
            (period, taxi_type, *q1_metrics)
            for period in ("2024-03", "2024-Q1")
            for taxi_type in ("all", "yellow")
        ]
        + [
            (period, taxi_type, *q2_metrics)
            for period in ("2024-04", "2024-Q2")
            for taxi_type in ("all", "green")
        ]
        + [
            (period, *row)
            for period in ("2024", "all")
            for row in [
                ("all", *total_metrics),
                ("green", *q2_metrics),
                ("yellow", *q1_metrics),
            ]
        ]
    )


def test_hour_of_week_groups_trips_by_pickup_weekday_and_hour(outcome):
    pickups = (
        "2024-01-14 23:59:59",
        "2024-01-15 00:00:00",
        "2024-01-22 00:59:59",
        "2024-03-10 02:30:00",
    )
    hourly_counts = outcome(
        jobs.hour_of_week_report,
        map(trip, pickups),
        "iso_weekday",
        "pickup_hour",
        "trip_count",
    )
    assert hourly_counts == [(1, 0, 2), (7, 2, 1), (7, 23, 1)]


def test_rolling_weeks_span_calendar_days_not_rows(outcome):
    trips = [
        trip(f"2024-{day} 10:00:00") for day in ("01-25", "01-31", "02-01", "02-08")
    ]
    assert outcome(jobs.rolling_week_report, trips) == [
        ("2024-01-25", "yellow", 1, 24.0, 0, None, 24.0),
        ("2024-01-31", "yellow", 2, 48.0, 0, None, 48.0),
        ("2024-02-01", "yellow", 2, 48.0, 1, 100.0, 24.0),
        ("2024-02-08", "yellow", 1, 24.0, 2, -50.0, 48.0),
    ]


def test_year_over_year_compares_months_with_null_ratio_for_zero_baseline(outcome):
    history = [trip(), trip("2024-01-16"), trip("2024-02-29", **ZERO_AMOUNTS)]
    source_rows = [source_row("2025-01-31 23:59:59")] * 2 + [source_row("2025-03-01")]
    assert outcome(jobs.year_over_year_report, history, yellow=source_rows) == [
        ("yellow", 1, 2, 1, 48.0, 24.0, 0.5, 0.5),
        ("yellow", 2, 1, 0, 0.0, 0.0, 0.0, None),
        ("yellow", 3, 0, 1, 0.0, 24.0, None, None),
    ]


def test_peak_concurrency_spans_midnight_and_treats_dropoff_as_exclusive(outcome):
    trips = [
        trip("2024-01-15 23:35:00"),
        trip("2024-01-15 23:50:00"),
        trip("2024-01-15 23:55:00"),
    ]
    assert outcome(
        jobs.peak_concurrent_trips, [*trips, trip("2024-01-20 23:45:00")]
    ) == [
        ("yellow", "2024-01-15", 2, "2024-01-15 23:55:00", 1800),
        ("yellow", "2024-01-16", 2, "2024-01-16 00:00:00", 900),
        ("yellow", "2024-01-20", 1, "2024-01-20 23:45:00", 900),
    ]


def test_locations_with_equal_revenue_share_a_rank(outcome):
    trips = [
        trip(),
        trip(taxi_type="green"),
        trip(pickup_location_id=0, total_amount=48.0),
        trip(pickup_location_id=7),
    ]
    assert outcome(
        jobs.pickup_location_report, [*trips, trip("2024-02-01", **ZERO_AMOUNTS)]
    ) == [
        ("2024-01", 0, 1, 48.0, 0.0, 0.4, 1),
        ("2024-01", 7, 1, 24.0, 0.0, 0.2, 3),
        ("2024-01", 100, 2, 48.0, 0.5, 0.4, 1),
        ("2024-02", 100, 1, 0.0, 0.0, 0.0, 1),
    ]


def test_top_routes_returns_ten_and_breaks_ties_by_lowest_location_id(outcome):
    trips = [trip(pickup_location_id=location_id) for location_id in range(13)] + [
        trip("2024-01-16", pickup_location_id=12)
    ]
    routes = outcome(
        jobs.top_routes, trips, "route_rank", "pickup_location_id", "trip_count"
    )
    assert routes == [
        (1, 12, 2),
        *((location_id + 1, location_id, 1) for location_id in range(1, 10)),
    ]


def test_net_flow_counts_pickup_and_dropoff_hours_separately_and_skips_missing_locations(
    outcome,
):
    trips = [
        trip("2024-01-15 23:45:00"),
        trip(pickup_location_id=200, dropoff_location_id=0),
    ]
    assert outcome(jobs.location_net_flow, trips) == [
        (100, 23, 1, 0, -1, -1),
        (200, 0, 0, 1, 1, 1),
        (200, 10, 1, 0, -1, 0),
    ]


def test_tip_bands_include_lower_bound_and_are_capped_at_fifty(outcome):
    trips = [
        trip(pickup_location_id=location_id, tip_amount=tip)
        for location_id, tip in enumerate([0.0, 3.99, 4.0, 30.0])
    ]
    assert outcome(
        jobs.tip_rate_bands, [*trips, trip(payment_type_id=9, fare_amount=0.0)]
    ) == [
        ("yellow", "Credit card", 0, 1, 1, 0.0, 0.25),
        ("yellow", "Credit card", 15, 1, 0, 3.99, 0.25),
        ("yellow", "Credit card", 20, 1, 0, 4.0, 0.25),
        ("yellow", "Credit card", 50, 1, 0, 30.0, 0.25),
        ("yellow", "unmapped", 0, 1, 0, 4.0, 1.0),
    ]


def test_percentiles_are_discrete_and_count_duplicate_values(outcome):
    trips = [
        trip(pickup_location_id=location_id, trip_distance_miles=miles)
        for location_id, miles in enumerate([1.0, 2.0, 2.0, 9.0])
    ]
    assert outcome(
        jobs.trip_percentiles,
        trips,
        "measure_name",
        "trip_count",
        "p25",
        "p50",
        "p75",
        "p90",
        "p99",
    ) == [
        ("avg_speed_mph", 4, 4.0, 8.0, 8.0, 36.0, 36.0),
        ("total_amount", 4, *[24.0] * 5),
        ("trip_distance_miles", 4, 1.0, 2.0, 2.0, 9.0, 9.0),
        ("trip_duration_minutes", 4, *[15.0] * 5),
    ]
