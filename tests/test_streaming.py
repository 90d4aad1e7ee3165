"""Streaming tests with per-file restarts and batch replays, checked against hand-computed results."""

from __future__ import annotations

import os
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterbook import DateWindow, Store
from meterbook.plans.load import load_files, replace_lookup
from meterbook.schemas import FLEETS, INGESTED
from meterbook.sources.tables import Table
from meterbook.streaming import load_checks, locations, readers, tables
from tests.rows import (
    make_arrow_table,
    at,
    ingested_row,
    write_monthly_file,
    source_row,
    make_source_table,
)
from tests.support import collect_sorted_rows

YEAR = DateWindow.year(2024)


@pytest.fixture(params=[False, True], ids=["smoothly", "crashing"])
def catch_up(request, store, monkeypatch):
    """Return a function that runs a streaming job until all available files are processed.

    In the crashing variant, the first attempt fails right after its first commit, so Spark replays a
    batch that has already been partially or fully applied.
    """
    replace_lookup(store)
    original_commit = Table.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("staged crash")

    def run(job, stream) -> None:
        if request.param:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="staged crash"
            ):
                patch.setattr(Table, "commit", commit_then_fail)
                job(stream, store).awaitTermination()
        job(stream, Store(store.spark, store.root)).awaitTermination()

    return run


@pytest.fixture
def arrive(spark, source, catch_up):
    """Return a function that writes ingested rows to one source file and runs a streaming job on it."""

    def run(job, *rows) -> None:
        pq.write_table(
            make_arrow_table(rows, INGESTED),
            Path(source, f"{uuid.uuid4().hex}.parquet"),
        )
        catch_up(job, readers.stream_history(spark, source))

    return run


def test_streaming_ingestion_is_exactly_once_and_matches_batch_load(
    spark, store, source, catch_up, tmp_path
):
    stream = readers.stream_landing_files(spark, source, YEAR, FLEETS)
    write_monthly_file(
        source,
        "2024-03",
        make_source_table(source_row(), source_row(), source_row(vendorid=0)),
    )
    write_monthly_file(source, "2025-01", make_source_table(source_row()))
    catch_up(tables.keep_ingested, stream)
    late_file = write_monthly_file(
        source,
        "2024-01",
        make_source_table(source_row(fleet="green"), fleet="green"),
        "green",
    )
    os.utime(late_file, (1e9, 1e9))
    catch_up(tables.keep_ingested, stream)

    batch_store = Store(spark, str(tmp_path / "batch"))
    load_files(batch_store, source, YEAR, FLEETS)
    assert store.ingested.read().count() == 3
    assert collect_sorted_rows(
        store.ingested.read().drop("loaded_at")
    ) == collect_sorted_rows(batch_store.ingested.read().drop("loaded_at"))


def test_clean_table_deduplicates_across_batches(store, arrive):
    other_trip = ingested_row(pickup_location_id=5)
    arrive(tables.keep_clean, ingested_row(), other_trip)
    arrive(
        tables.keep_clean,
        ingested_row(trip_id=9, trip_distance_miles=50.0),
        other_trip | {"trip_id": 3},
    )
    arrive(tables.keep_clean, ingested_row(trip_id=8), other_trip | {"trip_id": 2})
    assert collect_sorted_rows(store.clean_trips(), "trip_id") == [(3,)]


def test_late_data_updates_earlier_report_day(spark, store, source, catch_up):
    stream = readers.stream_landing_files(spark, source, YEAR)
    write_monthly_file(source, "2024-01", make_source_table(source_row()))
    catch_up(tables.keep_report, stream)
    assert collect_sorted_rows(store.daily_report(), "trip_count") == [(1,)]
    write_monthly_file(
        source,
        "2024-06",
        make_source_table(
            source_row(), source_row("2024-01-15 22:00:00"), source_row("2024-06-01")
        ),
    )
    catch_up(tables.keep_report, stream)
    assert [row.trip_count for row in store.daily_report().collect()] == [2, 1]


def test_invalid_rows_are_counted_and_quarantined_exactly_once(store, arrive):
    invalid_row = ingested_row(
        trip_id=2, taxi_type="Yellow", tolls_amount=-1.0, payment_type_id=0
    )
    missing_values_row = ingested_row(
        taxi_type=None, passenger_count=None, fare_amount=float("nan")
    )
    arrive(
        load_checks.watch_loads,
        invalid_row,
        missing_values_row | {"loaded_at": "2024-09-09 00:00:00"},
    )
    arrive(
        load_checks.watch_loads,
        invalid_row,
        ingested_row(trip_id=3, source_url="second.parquet", payment_type_id=0),
    )
    assert collect_sorted_rows(load_checks.counts_table(store).read()) == [
        ("first.parquet", 3, "2024-09-09 00:00:00", 2, 2, 2, 2),
        ("second.parquet", 1, "2024-02-01 03:00:00", 0, 0, 1, 1),
    ]
    quarantined_rows = collect_sorted_rows(
        load_checks.quarantine_table(store).read(),
        "trip_id",
        *load_checks.VIOLATION_FLAGS,
    )
    assert quarantined_rows == [
        (2, True, True, True),
        (2, True, True, True),
        (3, False, False, True),
    ]


def test_trip_is_counted_once_per_sliding_window_across_month_boundary(store, arrive):
    midnight_trip = ingested_row("2024-02-01 00:00:00")
    arrive(
        locations.track_demand,
        midnight_trip,
        midnight_trip,
        ingested_row(passenger_count=0),
    )
    arrive(
        locations.track_demand,
        midnight_trip | {"trip_id": 2},
        ingested_row("2024-01-31 23:59:59", seconds=20_000),
    )
    windows = [
        (str(start)[5:16], *metrics)
        for _, start, *metrics in collect_sorted_rows(
            locations.demand_table(store).read()
        )
    ]
    assert windows == [
        ("01-31 23:00", 1, 2400),
        ("01-31 23:30", 2, 4800),
        ("02-01 00:00", 1, 2400),
    ]


def test_late_pickup_merges_sessions_across_month_boundary(store, arrive):
    def collect_sessions() -> list[tuple]:
        rows = collect_sorted_rows(
            locations.sessions_table(store).read(),
            "first_pickup",
            "last_pickup",
            "pickup_count",
        )
        return [(str(first)[5:], str(last)[5:], count) for first, last, count in rows]

    pickups = (
        "2024-01-10 08:00:00",
        "2024-01-31 23:40:00",
        "2024-02-01 00:40:00",
        "2024-02-01 01:10:01",
    )
    arrive(
        locations.track_spells,
        *map(ingested_row, pickups),
        ingested_row(pickup_location_id=0),
    )
    assert len(collect_sessions()) == 4
    arrive(locations.track_spells, *[ingested_row("2024-02-01 00:10:00")] * 2)
    arrive(locations.track_spells, ingested_row("2024-01-31 23:10:00"))
    assert collect_sessions() == [
        ("01-10 08:00:00", "01-10 08:00:00", 1),
        ("01-31 23:10:00", "02-01 00:40:00", 5),
        ("02-01 01:10:01", "02-01 01:10:01", 1),
    ]


def write_and_process_batch(store: Store, source: str, job, *rows) -> None:
    pq.write_table(
        make_arrow_table(rows, INGESTED), Path(source, f"{uuid.uuid4().hex}.parquet")
    )
    job(readers.stream_history(store.spark, source), store).awaitTermination()


def test_streaming_matches_batch_load_under_schema_drift(
    spark, store, source, tmp_path
):
    for fleet in FLEETS:
        table = make_source_table(source_row(fleet=fleet), fleet=fleet)
        column_mapping = {
            table.column_names[0]: "VendorID",
            "pu_location_id": "PULocationID",
            "do_location_id": "DOLocationID",
        }
        write_monthly_file(
            source, "2024-01", table.rename_columns(column_mapping), fleet
        )
        write_monthly_file(
            source,
            "2024-02",
            table.drop_columns("tolls_amount").set_column(0, "vendor_id", [[1.0]]),
            fleet,
        )
    tables.keep_ingested(
        readers.stream_landing_files(spark, source, YEAR, FLEETS), store
    ).awaitTermination()
    batch_store = Store(spark, str(tmp_path / "batch"))
    assert (
        sum(file.rows_loaded for file in load_files(batch_store, source, YEAR, FLEETS))
        == 4
    )
    assert collect_sorted_rows(
        store.ingested.read().drop("loaded_at")
    ) == collect_sorted_rows(batch_store.ingested.read().drop("loaded_at"))

    write_monthly_file(
        source,
        "2024-03",
        make_source_table(source_row()).drop_columns("tpep_pickup_datetime"),
    )
    with pytest.raises(StreamingQueryException, match="lacks tpep_pickup_datetime"):
        tables.keep_ingested(
            readers.stream_landing_files(spark, source, YEAR, FLEETS), store
        ).awaitTermination()
    assert store.ingested.version().number == 1


def test_overflow_nulls_window_revenue_without_failing_stream(store, source):
    totals = {1: (1e17, 5e17), 2: (6e16, 7e16), 3: (24.0, 25.0)}
    rows = (
        ingested_row(pickup_location_id=location_id, total_amount=total)
        for location_id in totals
        for total in totals[location_id]
    )
    write_and_process_batch(store, source, locations.track_demand, *rows)
    write_and_process_batch(
        store, source, locations.track_demand, ingested_row(pickup_location_id=1)
    )
    windows = collect_sorted_rows(
        locations.demand_table(store).read().drop("window_start").distinct()
    )
    assert windows == [(1, 3, None), (2, 2, None), (3, 2, 4900)]


def test_late_pickup_rewrites_only_session_end_date_partition(store, source):
    sessions = locations.sessions_table(store)
    start = at("2024-03-01 00:00:00")
    five_day_session_trips = [
        ingested_row(start + timedelta(minutes=30 * step)) for step in range(240)
    ]
    isolated_trips = [
        ingested_row(f"2024-{day} 08:00:00")
        for day in ("01-01", "01-02", "01-03", "12-31")
    ]
    write_and_process_batch(
        store, source, locations.track_spells, *isolated_trips, *five_day_session_trips
    )
    write_and_process_batch(
        store,
        source,
        locations.track_spells,
        ingested_row("2024-01-02 08:10:00"),
        ingested_row("2024-03-02 08:10:00"),
    )
    assert sessions.version().changed_days == ["2024-01-02", "2024-03-05"]
    assert [
        count
        for _, count in collect_sorted_rows(
            sessions.read(), "first_pickup", "pickup_count"
        )
    ] == [1, 2, 1, 241, 1]


def test_processing_time_trigger_ingests_new_files(spark, store, source):
    query = tables.keep_ingested(
        readers.stream_landing_files(spark, source, YEAR, files_per_batch=1),
        store,
        every="1 second",
    )
    try:
        for month in ("2024-01", "2024-02"):
            staged_file = write_monthly_file(
                Path(source).parent, month, make_source_table(source_row())
            )
            staged_file.rename(Path(source, staged_file.name))
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.ingested.version().number == store.ingested.read().count() == 2
