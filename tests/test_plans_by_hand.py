"""Tests for run requests, relabelling, corrections, quarantine and incremental checks on small synthetic datasets."""

from __future__ import annotations

from datetime import date, timedelta
from math import nan

import pytest

from meterbook import DateWindow
from meterbook.datasets import DataCatalog
from meterbook.plans import corrections, jobs, quarantine, refresh
from meterbook.plans.load import replace_lookup
from meterbook.quality import suites, upkeep
from meterbook.quality.jobs import ID_COLLISIONS, publish_data_dictionary
from meterbook.sources.tables import Table
from tests.rows import at, write_dataset, history, source_row
from tests.rows import ingested_row as trip
from tests.support import get_physical_plan, collect_sorted_rows

LATER_LOADED_AT = "2024-10-01 00:00:00"
SPEED_OUTLIER = {"trip_distance_miles": 50.0}
SOURCE_ROWS = [source_row("2025-01-31 23:59:59")] * 2 + [
    source_row("2025-02-01"),
    source_row("2025-01-20", file_month="2025-02"),
]


def make_request(
    request_id: int, start: str | None, end: str | None, **overrides
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": at("2026-01-01"),
        "start_date": start,
        "end_date": end,
    } | overrides


def crash(*_, **__):
    raise ZeroDivisionError("staged crash")


def test_dry_run_reports_first_error_and_counts_only_files_in_window(outcome):
    requests = [
        make_request(1, "2025-01-01", "2025-01-31"),
        make_request(2, "2025-01-20", "2025-02-01", taxi_types=[" YELLOW", "green"]),
        make_request(3, "2025-02-30", "2025-01-01", taxi_types=[]),
        make_request(4, "2025-01-02", "2025-01-01", taxi_types=[]),
        make_request(5, "2025-01-01", "2025-01-01", taxi_types=["blue"]),
        make_request(6, "2025-01-20", "2025-01-20"),
    ]
    assert outcome(jobs.dry_run_requests, yellow=SOURCE_ROWS, requests=requests) == [
        (1, "ok", 1, 1, 2),
        (2, "ok", 4, 2, 4),
        (3, "bad_date", 0, 0, 0),
        (4, "end_before_start", 0, 0, 0),
        (5, "no_fleet", 0, 0, 0),
        (6, "nothing_loaded", 1, 0, 0),
    ]


def test_replay_applies_full_refresh_only_if_it_loaded_rows(outcome):
    requests = [
        make_request(1, "2025-01-01", "2025-02-28"),
        make_request(2, "2025-01-31", "2025-01-31", full_refresh=True),
        make_request(3, "2025-01-31", "2025-02-01"),
        make_request(4, "2025-06-01", "2025-06-30", full_refresh=True),
    ]
    restored = outcome(jobs.replay_run_requests, yellow=SOURCE_ROWS, requests=requests)
    assert restored == [("yellow", "2025-01", 4, 2, 1), ("yellow", "2025-02", 1, 1, 1)]


def test_year_of_daily_requests_loads_each_correctly_filed_row_once(outcome):
    days = [str(date(2025, 1, 1) + timedelta(offset)) for offset in range(365)]
    requests = [
        make_request(request_id, day, day) for request_id, day in enumerate(days)
    ]
    restored = outcome(
        jobs.replay_run_requests,
        yellow=[*map(source_row, days), SOURCE_ROWS[-1]],
        requests=requests,
    )
    assert [row[2:] for row in restored] == [
        (n, n, n) for n in (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)
    ]


def test_relabel_swaps_cash_and_card_and_preserves_other_codes(outcome):
    cash = {"payment_type_id": 1, "fare_amount": 0.0, "tip_amount": 0.0}
    rows = [
        trip(),
        trip(seconds=901, **cash),
        trip(seconds=902, **cash),
        trip(seconds=903, payment_type_id=9),
    ]
    assert outcome(jobs.relabel_payment_codes, rows) == [
        ("2024-01-15", "yellow", 4, 1, 2, 25.0, 50.0, 20.0, 0.0)
    ]


def test_reload_supersedes_same_file_and_day_even_with_invalid_row(outcome):
    reloaded = [
        trip(),
        trip(seconds=600),
        trip(total_amount=25.01, taxi_type=" Yellow", loaded_at=LATER_LOADED_AT),
    ]
    with_late_row = [
        trip("2024-01-16"),
        trip("2024-01-16 09:00:00", source_month="2024-05", loaded_at=LATER_LOADED_AT),
    ]
    invalidated = [
        trip("2024-01-17"),
        trip("2024-01-17", passenger_count=0, loaded_at=LATER_LOADED_AT),
    ]
    columns = (
        "trip_date",
        "trip_count",
        "total_revenue_amount",
        "trip_change",
        "revenue_change",
    )
    assert outcome(
        jobs.report_latest_editions, reloaded + with_late_row + invalidated, *columns
    ) == [
        ("2024-01-15", 1, 25.01, -2, -48.0),
        ("2024-01-16", 2, 48.0, 0, 0.0),
    ]


def test_rollback_deletes_restores_and_updates_trips_idempotently(spark, store):
    good_rows = [trip(f"2024-01-0{day}") for day in (1, 2, 3)] + [
        trip("2024-01-05", loaded_at="2024-11-01 00:00:00")
    ]
    bad_batch = [
        good_rows[0],
        good_rows[1] | {"trip_id": 2},
        good_rows[2] | SPEED_OUTLIER,
        trip("2024-01-04"),
    ]
    replace_lookup(store)
    store.ingested.append(
        history(
            spark,
            *good_rows,
            *(row | {"loaded_at": LATER_LOADED_AT} for row in bad_batch),
        )
    )
    changes = collect_sorted_rows(
        corrections.roll_back(store, "2024-10-01", "2024-11-01")
    )
    assert [row[2:] for row in changes] == [
        (0, 0, 0, 1, 24.0),
        (0, 0, 1, 1, 24.0),
        (0, 1, 0, 1, 24.0),
        (1, 0, 0, 0, 0.0),
        (0, 0, 0, 1, 24.0),
    ]
    versions = [
        table.version() for table in (store.ingested, store.clean, store.report)
    ]
    corrections.roll_back(store, "2024-10-01", "2024-11-01")
    assert [
        table.version() for table in (store.ingested, store.clean, store.report)
    ] == versions
    assert collect_sorted_rows(store.ingested.read()) == collect_sorted_rows(
        history(spark, *good_rows)
    )


def test_interrupted_rollback_completes_on_retry(spark, store, monkeypatch):
    replace_lookup(store)
    store.ingested.append(
        history(spark, trip(), trip(trip_id=2, loaded_at=LATER_LOADED_AT))
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "reclean_days", crash)
        corrections.roll_back(store, "2024-10-01", "2024-11-01")
    corrections.roll_back(store, "2024-10-01", "2024-11-01")
    assert collect_sorted_rows(store.clean_trips(), "trip_id") == [(1,)]


def test_repaired_rows_can_insert_update_and_delete_report_days(outcome):
    rows = [
        source_row("2025-01-01", passenger_count=0, tip_amount=nan, tolls_amount=None),
        *(
            source_row("2025-01-02"),
            source_row("2025-01-02 09:00:00", passenger_count=None),
        ),
        *(
            source_row("2025-01-03"),
            source_row("2025-01-03", trip_distance=50.0, tolls_amount=None),
        ),
        *(source_row("2025-01-04"), source_row("2025-01-04", passenger_count=0)),
        source_row("2025-01-05", passenger_count=-1),
    ]
    assert outcome(jobs.replay_quarantined_rows, yellow=[rows[0], *rows]) == [
        ("2025-01-01", "yellow", "insert", 2, 0, 1, 0.0, 24.0),
        ("2025-01-02", "yellow", "update", 1, 1, 2, 24.0, 48.0),
        ("2025-01-03", "yellow", "delete", 1, 1, 0, 24.0, 0.0),
    ]


def test_replay_interrupted_after_append_does_not_duplicate_or_lose_rows(
    spark, store, tmp_path, monkeypatch
):
    rows = [source_row(passenger_count=0), source_row(passenger_count=0, vendorid=0)]
    window = DateWindow.year(2024)
    catalog = DataCatalog(spark, write_dataset(tmp_path, yellow=rows))
    quarantine.set_aside(store, {"yellow": catalog.delivered("yellow")}, window)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", crash)
        quarantine.replay(store, window, "published")
    for _ in range(2):
        quarantine.replay(store, window, "published")
    assert collect_sorted_rows(
        store.ingested.read(), "passenger_count", "source_url"
    ) == [(1, "published/yellow_tripdata_2024-01.parquet")]
    assert collect_sorted_rows(
        quarantine.quarantine_table(store, "yellow").read(), "passenger_count", "reason"
    ) == [(0, "bad_vendor")]


def test_incremental_checks_match_full_evaluation_and_only_semi_join_other_days(
    spark, store, monkeypatch
):
    def apply_and_verify(*rows) -> upkeep.CheckReport:
        report = upkeep.apply_batch(store, history(spark, *rows), ID_COLLISIONS)
        assert (
            set(suites.CLEAN_SUITE.evaluate(store.clean_trips())) < set(report.results)
            and len(report.results) == 57
        )
        return report

    replace_lookup(store)
    colliding_rows = [
        trip("2024-02-01", trip_id=7),
        trip("2024-02-02", trip_id=7),
        trip("2024-02-03"),
    ]
    assert apply_and_verify(
        trip(payment_type_id=99), trip("2024-03-01", trip_id=5), *colliding_rows
    ).failed

    plans, original_replace = {}, Table.replace

    def capture_plan_and_replace(table, rows, **lineage):
        plans[table.path.rpartition("/")[2]] = get_physical_plan(rows)
        original_replace(table, rows, **lineage)

    monkeypatch.setattr(Table, "replace", capture_plan_and_replace)
    # The updated row resolves its trip_id collision with February and introduces one with March.
    assert not apply_and_verify(trip(trip_id=5)).failed
    outcomes = upkeep.outcomes_table(store).read().filter("outcome != 'passed'")
    assert collect_sorted_rows(outcomes) == [
        ("clean_trips", "trip_id", "unique", 5, 2, 0, "waived")
    ]
    assert (
        "LeftSemi" in plans["clean_trips_shared_ids"]
        and "SortMergeJoin" not in plans["clean_trips_shared_ids"]
    )


def test_data_dictionary_describes_every_column_even_for_empty_tables(outcome):
    rows = [
        trip(passenger_count=0, tip_amount=tip)
        for tip in (None, nan, nan, 0.0, -0.0, 1.0)
    ]
    entries = {row[:2]: row[2:] for row in outcome(publish_data_dictionary, rows)}
    assert (
        len({(table, entry[4]) for (table, _), entry in entries.items() if entry[4]})
        == len(entries)
        == 47
    )
    assert [key for key, entry in entries.items() if entry[2]] == [
        ("daily_report", "taxi_type"),
        ("daily_report", "trip_date"),
        ("payment_lookup", "payment_type_id"),
    ]
    without_descriptions = {
        key: entry[:4] + entry[5:] for key, entry in entries.items()
    }
    assert without_descriptions["trip_history", "tip_amount"] == (
        12,
        "double",
        False,
        "non_negative",
        6,
        1,
        3,
    )
    assert without_descriptions["clean_trips", "trip_id"] == (
        1,
        "bigint",
        False,
        "not_null,unique",
        0,
        0,
        0,
    )
    assert without_descriptions["daily_report", "card_trip_share_pct"] == (
        14,
        "double",
        False,
        "max,non_negative",
        0,
        0,
        0,
    )
