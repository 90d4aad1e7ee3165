"""Test that incremental updates match a full rebuild and rewrite only the affected partitions."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from meterbook import Limits, Store, clean_trips, daily_report
from meterbook.operators.clean import diff_trips
from meterbook.plans import maintenance, refresh
from meterbook.plans.load import replace_lookup
from meterbook.plans.refresh import merge_into_clean, update_clean, update_report
from meterbook.schemas import CARD, CASH
from tests.rows import history, ingested_row
from tests.support import get_physical_plan, collect_sorted_rows

SPEED_OUTLIER = {"trip_distance_miles": 50.0}


@pytest.fixture
def built(spark, store):
    """Return a store with a January trip loaded once and a February trip loaded twice."""
    replace_lookup(store)
    february_row = ingested_row("2024-02-10 08:00:00", trip_id=7)
    load(
        store,
        history(
            spark,
            ingested_row(),
            february_row,
            february_row | {"loaded_at": "2024-03-01 00:00:00"},
        ),
    )
    return store


def load(store: Store, df) -> None:
    store.ingested.append(df)
    update_clean(store)
    update_report(store)


def merge(store: Store, *rows) -> list[tuple]:
    before_df = store.clean.read()
    merge_into_clean(store, history(store.spark, *rows))
    return collect_sorted_rows(
        diff_trips(before_df, store.clean.read()), "change_type", "trip_id"
    )


def test_merge_updates_deletes_and_reinserts_trip(built):
    assert merge(built, ingested_row()) == []
    assert merge(built, ingested_row(trip_id=2)) == [("update", 2)]
    assert merge(built, ingested_row(trip_id=5, **SPEED_OUTLIER)) == [("delete", 2)]
    assert merge(built, ingested_row(trip_id=4)) == []
    assert merge(built, ingested_row(trip_id=6)) == [("insert", 6)]


def test_merge_deduplicates_against_unrounded_stored_values(built):
    merge(built, ingested_row(trip_distance_miles=3.004, payment_type_id=1))
    assert (
        merge(built, ingested_row(trip_distance_miles=3.002, payment_type_id=3)) == []
    )


def test_out_of_order_and_repeated_loads_match_full_rebuild(store, awkward):
    history_df = awkward.history()
    store.lookup.replace(awkward.lookup())
    for bucket in (2, 0, 1, 0):
        load(
            store,
            history_df.filter(F.pmod(F.xxhash64(*history_df.columns), 3) == bucket),
        )
    expected_df = clean_trips(history_df, awkward.lookup())
    assert store.clean.version().changed_days is not None
    assert collect_sorted_rows(store.clean_trips()) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(store.daily_report()) == collect_sorted_rows(
        daily_report(expected_df)
    )


def test_day_is_removed_from_report_when_its_only_trip_is_deleted(spark, built):
    february_partitions = [
        folder
        for folder in built.clean.version().folders
        if folder.endswith("2024-02-10")
    ]
    load(built, history(spark, ingested_row(trip_id=2, **SPEED_OUTLIER)))
    assert [str(row.trip_date) for row in built.daily_report().collect()] == [
        "2024-02-10"
    ]
    assert february_partitions and set(february_partitions) < set(
        built.clean.version().folders
    )


def test_report_catches_up_on_missed_updates(spark, built):
    for day in ("2024-03-01", "2024-04-01"):
        built.ingested.append(history(spark, ingested_row(f"{day} 08:00:00")))
        update_clean(built)
    update_report(built)
    assert built.daily_report().count() == 4


def test_lookup_reload_triggers_rebuild_only_when_contents_change(built):
    folders = built.clean.version().folders
    replace_lookup(built)
    update_clean(built)
    assert built.clean.version().folders == folders

    built.lookup.replace(maintenance.swap_labels(built.lookup.read(), CASH, CARD))
    update_clean(built)
    update_report(built)
    assert collect_sorted_rows(
        built.daily_report(), "cash_trip_count", "card_trip_count"
    ) == [(1, 0), (1, 0)]


def test_incremental_update_works_after_retention_cleanup(spark, built):
    replace_lookup(built)
    maintenance.compact(built)
    for table in (built.lookup, built.ingested, built.clean, built.report):
        for folder in table.unused_folders():
            shutil.rmtree(folder.removeprefix("file:"))
    load(built, history(spark, ingested_row("2024-01-20 08:00:00")))
    assert built.clean.version().changed_days == ["2024-01-20"]
    assert built.daily_report().count() == 3


def test_new_limits_apply_to_existing_trips(built):
    update_clean(built, Limits(passengers=1))
    update_report(built)
    assert built.daily_report().isEmpty()
    update_clean(built)
    assert built.clean_trips().count() == 2


def test_compaction_keeps_earliest_duplicate_without_triggering_rebuild(built):
    folders = built.clean.version().folders
    compacted_df = maintenance.compact(built, keep_counts=True)
    assert collect_sorted_rows(compacted_df, "trip_id", "copy_count") == [
        (1, 1),
        (7, 2),
    ]
    assert (
        collect_sorted_rows(built.ingested.read(), "loaded_at")
        == [("2024-02-01 03:00:00",)] * 2
    )
    update_clean(built)
    assert built.clean.version().folders == folders


def test_unprocessed_rows_are_still_cleaned_after_compaction(spark, built):
    built.ingested.append(history(spark, ingested_row("2024-05-01 08:00:00")))
    maintenance.compact(built)
    update_clean(built)
    assert built.clean_trips().count() == 3


def test_compaction_interrupted_before_commit_loses_no_rows(built, monkeypatch):
    monkeypatch.setattr(built.ingested, "commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        maintenance.compact(built)
    assert built.ingested.read().count() == 3


def test_rebuild_shuffles_once_and_splits_large_partition_across_files(
    spark, built, monkeypatch
):
    plans, original_stage = [], built.clean.stage
    monkeypatch.setattr(
        built.clean,
        "stage",
        lambda df: plans.append(get_physical_plan(df)) or original_stage(df),
    )
    monkeypatch.setattr(refresh, "_ROWS_PER_FILE", 10)
    built.ingested.append(
        history(spark, *(ingested_row(pickup_location_id=i % 50) for i in range(100)))
    )
    refresh.rebuild_clean(built)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
    large_day_files, small_day_files = (
        len(built.clean.read_days([day]).inputFiles())
        for day in ("2024-01-15", "2024-02-10")
    )
    assert large_day_files > small_day_files == 1 and built.clean_trips().count() == 52


def test_clean_table_without_history_can_be_relabelled_but_not_rebuilt(spark, store):
    replace_lookup(store)
    merge_into_clean(store, history(spark, ingested_row()))
    impact_df = maintenance.relabel(
        store, maintenance.swap_labels(store.lookup.read(), CASH, CARD)
    )
    assert collect_sorted_rows(
        impact_df, "trip_count", "card_trips_before", "card_trips_after"
    ) == [(1, 1, 0)]
    with pytest.raises(ValueError, match="not made from"):
        update_clean(store)
    assert collect_sorted_rows(store.clean_trips(), "payment_type_name") == [(CASH,)]
