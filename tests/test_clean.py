"""Tests for trip cleaning and the daily report against hand-calculated results."""

from __future__ import annotations

from datetime import date
from math import inf, nan

import pytest
from pyspark.errors import PySparkException

from meterbook import Limits, clean_trips, daily_report
from meterbook.operators import clean
from meterbook.schemas import CLEAN_TRIPS, DAILY_REPORT
from meterbook.sources.lookup import default_lookup
from tests.rows import at, history, ingested_row
from tests.support import collect_sorted_rows

VALID_CASES = {
    "padded fleet": {"taxi_type": " Green "},
    "six passengers": {"passenger_count": 6},
    "a distance that rounds to zero": {"trip_distance_miles": 0.004},
    "80 miles": {"trip_distance_miles": 80.0, "seconds": 7200},
    "70 mph after rounding": {"trip_distance_miles": 70.004, "seconds": 3600},
    "two seconds across a minute": {
        "pickup": "2024-01-15 10:00:59",
        "seconds": 2,
        "trip_distance_miles": 0.5,
    },
    "180 minutes and 59 seconds": {"seconds": 10859},
    "a zero fare": {"fare_amount": 0.0},
    "a total equal to the fare": {"total_amount": 20.0},
    "an unlisted payment code": {"payment_type_id": 0},
}
INVALID_CASES = {
    "unknown fleet": {"taxi_type": "shuttle"},
    "no fleet": {"taxi_type": None},
    "no time under way": {"seconds": 0},
    "no pickup": {"pickup_datetime": None},
    "no passengers": {"passenger_count": 0},
    "seven passengers": {"passenger_count": 7},
    "more passengers than an int holds": {"passenger_count": 2**40},
    "no distance": {"trip_distance_miles": 0.0},
    "over 80 miles": {"trip_distance_miles": 80.001, "seconds": 7200},
    "over 70 mph": {"trip_distance_miles": 70.01, "seconds": 3600},
    "59 seconds inside a minute": {"seconds": 59, "trip_distance_miles": 0.1},
    "181 minutes": {"pickup": "2024-01-15 10:00:59", "seconds": 10801},
    "a total below the fare": {"total_amount": 19.999},
    **{
        f"{name} of {value}": {name: value}
        for name in (
            "trip_distance_miles",
            "fare_amount",
            "tip_amount",
            "tolls_amount",
            "total_amount",
        )
        for value in (None, nan, inf, -0.01)
    },
}


def run_clean_trips(spark, *rows, limits=Limits()):
    return clean_trips(history(spark, *rows), default_lookup(spark), limits)


def test_cleans_valid_trip(spark):
    trips = run_clean_trips(spark, ingested_row())
    timestamps = (at("2024-01-15 10:00"), at("2024-01-15 10:15"))
    assert collect_sorted_rows(trips) == [
        (
            1,
            date(2024, 1, 15),
            "yellow",
            *timestamps,
            2,
            3.0,
            15,
            12.0,
            "Credit card",
            20,
            4,
            24,
            20,
        )
    ]
    assert trips.schema.simpleString() == CLEAN_TRIPS.simpleString()


def test_cleaning_rules_at_boundary_values(spark):
    cases = VALID_CASES | INVALID_CASES
    rows = [
        ingested_row(trip_id=i, pickup_location_id=i, **overrides)
        for i, overrides in enumerate(cases.values())
    ]
    assert [
        list(cases)[i]
        for (i,) in collect_sorted_rows(run_clean_trips(spark, *rows), "trip_id")
    ] == list(VALID_CASES)


def test_limits_are_configurable(spark):
    outlier_row = ingested_row(
        passenger_count=9, trip_distance_miles=320.0, seconds=4 * 3600
    )
    assert (
        run_clean_trips(
            spark,
            outlier_row,
            limits=Limits(passengers=9, miles=320, minutes=240, mph=80),
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "position", range(len(clean.RANKING_COLUMNS)), ids=clean.RANKING_COLUMNS
)
def test_deduplication_respects_ranking_column_precedence(spark, position):
    base = ingested_row()
    rank_column, *tiebreakers = clean.RANKING_COLUMNS[position:]
    preferred = base | {rank_column: base[rank_column] + 1}
    duplicate = base | {name: base[name] + 1 for name in tiebreakers}
    deduplicated = clean.deduplicate_trips(
        clean.filter_plausible_rows(history(spark, duplicate, preferred, duplicate))
    )
    assert collect_sorted_rows(deduplicated, *clean.RANKING_COLUMNS) == [
        tuple(preferred[name] for name in clean.RANKING_COLUMNS)
    ]


def test_drops_trip_when_top_ranked_duplicate_is_outlier(spark):
    assert run_clean_trips(
        spark, ingested_row(), ingested_row(trip_id=2, trip_distance_miles=50.0)
    ).isEmpty()


def test_filters_implausible_rows_before_deduplication(spark):
    assert collect_sorted_rows(
        run_clean_trips(
            spark, ingested_row(), ingested_row(trip_id=2, passenger_count=7)
        ),
        "trip_id",
    ) == [(1,)]


def test_deduplication_compares_totals_in_cents(spark):
    rows = [
        ingested_row(trip_id=i, total_amount=total)
        for i, total in enumerate([24.004, 23.996, 24.01])
    ]
    assert collect_sorted_rows(
        run_clean_trips(spark, *rows), "trip_id", "total_amount"
    ) == [(1, 24.0), (2, 24.01)]


@pytest.mark.parametrize(
    "passengers", [2, 0], ids=["plausible row", "row dropped in the scan"]
)
@pytest.mark.parametrize(
    "damage",
    [
        {"pickup_datetime": "2024-02-30 10:00:00"},
        {"dropoff_datetime": "2024"},
        {"pickup_datetime": "2024-1-15 0:0:0.123"},
        {"pickup_datetime": "2024-01-15 0:0:0+09"},
        {"pickup_datetime": "2024-01-15         "},
    ],
)
def test_malformed_timestamp_fails_job(spark, store, passengers, damage):
    malformed_row = ingested_row(passenger_count=passengers, **damage)
    store.ingested.append(history(spark, ingested_row(), malformed_row).coalesce(1))
    with pytest.raises(PySparkException, match="Malformed time text"):
        clean_trips(store.ingested.read(), default_lookup(spark)).collect()


def test_report_aggregates_deduplicated_trips(spark):
    cash = {
        "payment_type_id": 1,
        "fare_amount": 40.0,
        "tip_amount": 0.0,
        "total_amount": 40.0,
    }
    zero_fare = {
        "payment_type_id": 3,
        "fare_amount": 0.0,
        "tip_amount": 1.0,
        "total_amount": 1.0,
    }
    trips = run_clean_trips(
        spark,
        ingested_row(),
        ingested_row(),
        ingested_row(
            "2024-01-15 11:00:00",
            1800,
            passenger_count=1,
            trip_distance_miles=10.0,
            **cash,
        ),
        ingested_row(
            "2024-01-15 12:00:59",
            2,
            passenger_count=3,
            trip_distance_miles=0.5,
            **zero_fare,
        ),
    )
    report = daily_report(trips)
    assert collect_sorted_rows(report) == [
        (
            date(2024, 1, 15),
            "yellow",
            3,
            6,
            13.5,
            15.33,
            17.61,
            60,
            5,
            20,
            65,
            1,
            1,
            33.33,
        )
    ]
    assert report.schema.simpleString() == DAILY_REPORT.simpleString()


def test_report_is_sorted_and_card_tip_rate_defaults_to_zero(spark):
    rows = [
        ingested_row("2024-01-16 00:00:00", payment_type_id=0),
        ingested_row(),
        ingested_row(taxi_type="green"),
    ]
    report = daily_report(run_clean_trips(spark, *rows)).collect()
    actual = [
        (row.trip_date.day, row.taxi_type, row.tip_rate_pct_card) for row in report
    ]
    assert actual == [(15, "green", 20), (15, "yellow", 20), (16, "yellow", 0)]


def test_report_sums_large_totals_without_overflow(spark):
    rows = [ingested_row(pickup_location_id=i, total_amount=9e16) for i in range(3)]
    assert collect_sorted_rows(
        daily_report(run_clean_trips(spark, *rows)), "total_revenue_amount"
    ) == [(2.7e17,)]


def test_cleaning_is_invariant_to_duplicates_and_repartitioning(awkward):
    ingested = awkward.history()
    lookup = awkward.lookup()
    assert collect_sorted_rows(
        clean_trips(ingested.union(ingested).repartition(13), lookup)
    ) == collect_sorted_rows(clean_trips(ingested, lookup))
