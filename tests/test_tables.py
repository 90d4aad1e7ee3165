"""Tests for table storage: atomic commits, idempotent batch writes and date partition overwrites."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterbook import Store
from meterbook.schemas import BIGINT, DATE, schema
from meterbook.sources.files import HadoopFileSystem
from meterbook.sources.tables import Batch
from tests.rows import make_df, history, ingested_row
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = schema(day=DATE, n=BIGINT)


@pytest.fixture
def rows(spark):
    def build(*entries: tuple[str, int]):
        return make_df(
            spark,
            ({"day": date.fromisoformat(day), "n": n} for day, n in entries),
            SCHEMA,
        )

    return build


@pytest.fixture
def table(store):
    return store.table("numbers", schema(id=BIGINT))


@pytest.fixture
def dated(store, rows):
    table = store.dated_table("days", SCHEMA, "day")
    table.replace(rows(("2024-01-01", 1), ("2024-01-02", 2), ("2024-02-01", 3)))
    return table


def numbers(rows) -> list[int]:
    return sorted(row[-1] for row in rows.collect())


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().collect() == []
    assert table.read().dtypes == [("id", "bigint")]


def test_append_does_not_deduplicate(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(2))
    assert numbers(table.read()) == [0, 0, 1, 1]


def test_self_overwrite_preserves_reader_snapshot(spark, table):
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 1"))
    assert (numbers(snapshot_df), numbers(table.read())) == ([0, 1, 2], [2])


def test_batch_writes_are_idempotent_per_writer(spark, table):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        table.append(spark.range(1), batch)
    table.replace(spark.range(9), Batch("b", 0))
    assert table.read().count() == 3


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100, numPartitions=4).filter(
                F.assert_true(F.col("id") < 99).isNull()
            )
        )
    assert numbers(table.read()) == [0, 1]


def test_commit_from_stale_version_is_rejected(spark, table):
    stale_version = table.version()
    table.append(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(stale_version, [])
    assert table.read().count() == 1


def test_attached_data_is_read_in_place_and_never_modified(spark, table, tmp_path):
    path = tmp_path / "elsewhere"
    spark.range(3).write.parquet(str(path))
    original_files = sorted(path.iterdir())
    table.attach(str(path))
    assert numbers(table.read()) == [0, 1, 2]
    table.replace(spark.range(1))
    assert sorted(path.iterdir()) == original_files
    assert table.unused_folders() == []


def test_store_can_be_moved(spark, table, tmp_path):
    table.append(spark.range(2))
    moved_table = Store(
        spark, str((tmp_path / "store").rename(tmp_path / "moved"))
    ).table("numbers", table.schema)
    assert (numbers(moved_table.read()), moved_table.unused_folders()) == ([0, 1], [])


def test_appended_since_distinguishes_appends_from_overwrites(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(5, 6))
    assert numbers(table.scan(table.appended_since(1))) == [5]
    superseded_folders = table.version().folders
    table.replace(spark.range(1))
    assert table.appended_since(1) is None
    assert sorted(table.unused_folders()) == sorted(superseded_folders)


def test_read_days_scans_only_requested_partitions(dated):
    day_df = dated.read_days(["2024-01-02"])
    assert numbers(day_df) == [2]
    assert all("2024-01-02" in file for file in day_df.inputFiles())
    assert numbers(dated.read_other_days(["2024-01-02"])) == [1, 3]


def test_replace_days_preserves_other_partitions(dated, rows):
    february_folders = [
        folder for folder in dated.version().folders if "2024-02" in folder
    ]
    dated.replace_days(
        rows(("2024-01-02", 20), ("2024-03-01", 40)), ["2024-01-02", "2024-03-01"]
    )
    assert numbers(dated.read()) == [1, 3, 20, 40]
    assert set(february_folders) < set(dated.version().folders)
    assert [("2024-01" in folder) for folder in dated.unused_folders()] == [True]


def test_replace_days_with_empty_input_clears_partition(dated, rows):
    dated.replace_days(rows(), ["2024-02-01"])
    assert numbers(dated.read()) == [1, 2]
    assert dated.days_changed_since(1) == ["2024-02-01"]
    assert dated.days_changed_since(0) is None


def test_small_table_is_still_partitioned_by_day(dated):
    assert sorted(dated.bytes_per_day()) == ["2024-01-01", "2024-01-02", "2024-02-01"]


def test_commit_resolves_version_without_listing_commit_log(store, table, monkeypatch):
    for _ in range(37):
        table.commit(table.version(), [])
    monkeypatch.delattr(HadoopFileSystem, "_entries")
    reopened_table = store.table("numbers", table.schema)
    reopened_table.commit(reopened_table.version(), [])
    assert table.version().number == 38


def test_fleet_and_month_filter_prunes_partitions_and_special_values_round_trip(
    spark, store
):
    regular_rows = [
        ingested_row(),
        ingested_row(source_month="2024-02"),
        ingested_row(taxi_type="green"),
    ]
    store.ingested.append(history(spark, *regular_rows))
    plan = get_physical_plan(
        store.ingested.read().filter("taxi_type = 'green' AND source_month = '2024-01'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*fleet[^\]]*month", plan)
    edge_case_rows = [
        ingested_row(taxi_type=name) for name in ("", None, " Yellow/")
    ] + [ingested_row(source_month="")]
    store.ingested.append(history(spark, *edge_case_rows))
    assert collect_sorted_rows(store.ingested.read()) == collect_sorted_rows(
        history(spark, *regular_rows, *edge_case_rows)
    )
    assert store.ingested.unused_folders() == []


def test_delete_rewrites_only_folders_with_matching_rows(spark, tmp_path):
    table = Store(spark, str(tmp_path / "a b%20c")).table("numbers", schema(id=BIGINT))
    table.append(spark.range(2))
    (unaffected_folder,) = table.version().folders
    table.append(spark.range(2, 5))
    table.delete(F.col("id") == 3)
    assert (
        numbers(table.read()) == [0, 1, 2, 4]
        and unaffected_folder in table.version().folders
    )
