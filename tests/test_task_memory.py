"""Tests that per-task memory usage stays bounded as tables grow."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterbook import session
from meterbook.datasets import DataCatalog
from meterbook.operators.clean import clean_trips
from meterbook.plans import corrections, maintenance, refresh
from meterbook.quality import dictionary, suites
from meterbook.streaming.readers import stream_history
from meterbook.streaming.tables import keep_clean
from tests.rows import at, write_dataset, ingested_row
from tests.support import (
    assert_copy_tasks_do_not_sort,
    collect_sorted_rows,
    capture_tasks,
)

ROWS, SHARE = 2000, 50


@pytest.fixture
def busy_store(spark, tmp_path, monkeypatch):
    """Return a store with five days of trip history, with row limits scaled down to match."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", SHARE)
    monkeypatch.setattr(refresh, "_ROWS_PER_FILE", SHARE // 5)
    rows = (
        ingested_row(at("2024-01-01") + timedelta(days=n % 5, seconds=n), trip_id=n)
        for n in range(ROWS)
    )
    return DataCatalog(spark, write_dataset(tmp_path, rows)).new_store()


@pytest.fixture
def full_days(spark, tmp_path, monkeypatch):
    """Return a catalog spanning the end of a leap year, with row limits scaled so each day fills one task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", SHARE)
    monkeypatch.setattr(refresh, "_ROWS_PER_FILE", 2 * SHARE)
    rows = (
        ingested_row(
            at("2024-12-10") + timedelta(days=n // SHARE, seconds=n), trip_id=n
        )
        for n in range(ROWS)
    )
    return DataCatalog(spark, write_dataset(tmp_path, rows))


def test_writing_ingested_rows_does_not_sort(spark, tmp_path, busy_store):
    table = busy_store.ingested
    assert_copy_tasks_do_not_sort(
        capture_tasks(spark, tmp_path, lambda: table.replace(table.read()))
    )
    assert table.read().count() == ROWS


def test_partitioned_write_bounds_rows_per_task(spark, tmp_path, monkeypatch):
    source = tmp_path / "rows.parquet"
    target = str(tmp_path / "folders")
    keys = [n % 70 for n in range(ROWS)]
    pq.write_table(
        pa.table({"id": range(ROWS), "key": keys}), source, row_group_size=ROWS // 10
    )
    monkeypatch.setattr(
        session, "_BYTES_PER_WRITING_TASK", source.stat().st_size // 4, raising=False
    )
    tasks = capture_tasks(
        spark,
        tmp_path,
        lambda: session.write_partitioned(
            spark.read.parquet(str(source)), target, "key"
        ),
    )
    assert max(task.read for task in tasks) < ROWS // 2
    assert collect_sorted_rows(spark.read.parquet(target)) == list(enumerate(keys))


def test_cleaning_and_id_checks_bound_rows_per_task(spark, tmp_path, busy_store):
    tasks = capture_tasks(
        spark,
        tmp_path,
        lambda: (
            refresh.rebuild_clean(busy_store),
            suites.record_clean_checks(busy_store),
        ),
    )
    assert max(task.received for task in tasks) < 4 * SHARE
    assert busy_store.clean_trips().count() == ROWS


def test_duplicate_id_count_is_exact_with_bounded_rows_per_task(
    spark, tmp_path, busy_store
):
    refresh.replace_clean(
        busy_store,
        busy_store.ingested.read().withColumn("trip_id", F.expr("trip_id div 2")),
    )
    tasks = capture_tasks(
        spark, tmp_path, lambda: suites.record_clean_checks(busy_store)
    )
    assert max(task.received for task in tasks) < 4 * SHARE
    unique_check_df = busy_store.check_results.read().filter("check_name = 'unique'")
    assert collect_sorted_rows(unique_check_df, "rows_checked", "observed") == [
        (ROWS, ROWS // 2)
    ]


def test_rebuild_clean_writes_large_date_partitions_in_separate_tasks(
    spark, tmp_path, full_days
):
    store = full_days.new_store()
    tasks = capture_tasks(spark, tmp_path, lambda: refresh.rebuild_clean(store))
    assert max(task.written for task in tasks) == SHARE
    assert collect_sorted_rows(store.clean_trips()) == collect_sorted_rows(
        clean_trips(full_days.history(), full_days.lookup())
    )


def test_stream_writes_large_date_partitions_in_separate_tasks(
    spark, tmp_path, full_days
):
    store = full_days.new_store(with_history=False)
    landing_dir = str(tmp_path / "landing")
    full_days.history().write.parquet(landing_dir)
    tasks = capture_tasks(
        spark,
        tmp_path,
        lambda: keep_clean(
            stream_history(spark, landing_dir), store
        ).awaitTermination(),
    )
    assert max(task.written for task in tasks) == SHARE
    assert collect_sorted_rows(store.clean_trips()) == collect_sorted_rows(
        clean_trips(full_days.history(), full_days.lookup())
    )


def test_stream_reads_large_batch_with_bounded_rows_per_task(
    spark, tmp_path, monkeypatch
):
    rows = (
        ingested_row(at("2024-01-01") + timedelta(seconds=n), trip_id=n)
        for n in range(ROWS)
    )
    catalog = DataCatalog(spark, write_dataset(tmp_path, rows))
    landing_file = tmp_path / "landing" / "rows.parquet"
    landing_file.parent.mkdir()
    pq.write_table(
        pq.read_table(catalog.table_path("trip_history")),
        landing_file,
        row_group_size=ROWS // 10,
    )
    monkeypatch.setattr(
        session, "_BYTES_PER_WRITING_TASK", landing_file.stat().st_size // 5
    )
    store = catalog.new_store(with_history=False)
    stream = stream_history(spark, str(landing_file.parent))
    tasks = capture_tasks(
        spark, tmp_path, lambda: keep_clean(stream, store).awaitTermination()
    )
    assert max(task.read for task in tasks) < ROWS // 2
    assert collect_sorted_rows(store.clean_trips()) == collect_sorted_rows(
        clean_trips(catalog.history(), catalog.lookup())
    )


def test_read_in_small_splits_inherits_config_and_leaves_session_unchanged(spark):
    overrides = {
        "spark.sql.files.maxPartitionBytes": "1024",
        "spark.sql.files.ignoreMissingFiles": "true",
    }

    def read(cloned_session):
        assert {key: cloned_session.conf.get(key) for key in overrides} == overrides
        return cloned_session.range(2)

    with session.session_settings(spark, overrides):
        original_conf = spark.conf.getAll
        df = session.read_in_small_splits(spark, read)
        assert spark.conf.getAll == original_conf
    assert df.sparkSession is spark and SparkSession.getActiveSession() is spark
    assert not spark.catalog.listTables("global_temp", "meterbook_*")
    assert collect_sorted_rows(df) == [(0,), (1,)]


def test_read_in_small_splits_supports_session_with_application_level_config(
    spark, tmp_path
):
    options = {"spark.checkpoint.dir": str(tmp_path), "fs.example.region": "north"}
    configured_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), options
    )

    def read(cloned_session):
        assert cloned_session.conf.get("fs.example.region") == "north"
        assert cloned_session.conf.get("spark.sql.files.maxPartitionBytes") == str(
            session._BYTES_PER_WRITING_TASK
        )
        return cloned_session.range(2)

    assert collect_sorted_rows(
        session.read_in_small_splits(configured_session, read)
    ) == [(0,), (1,)]


def test_merge_partitions_existing_trips_by_row_count_not_bytes(
    spark, tmp_path, monkeypatch
):
    trip_count, rows_per_task = 40_000, 2000
    monkeypatch.setattr(session, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(refresh, "_ROWS_PER_FILE", 2 * rows_per_task)
    rows = (
        ingested_row(at("2024-01-01") + timedelta(seconds=n), trip_id=n)
        for n in range(trip_count)
    )
    catalog = DataCatalog(spark, write_dataset(tmp_path, rows))
    store = catalog.new_store(with_history=False)
    refresh.merge_into_clean(store, catalog.history().filter("trip_id > 0"))
    tasks = capture_tasks(
        spark,
        tmp_path,
        lambda: refresh.merge_into_clean(
            store, catalog.history().filter("trip_id = 0")
        ),
    )
    assert max(task.received for task in tasks) <= 2 * rows_per_task
    assert store.clean_trips().count() == trip_count


def test_deduplicates_large_small_and_outlier_date_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(refresh, "_ROWS_PER_FILE", 300)
    trips_per_day = {
        date(1900, 1, 1): 20,
        date(2024, 2, 29): 400,
        date(2024, 3, 1): 1,
        date(2099, 6, 1): 1,
    }
    pickups = [
        at(day.isoformat()) + timedelta(seconds=n)
        for day, count in trips_per_day.items()
        for n in range(count)
    ]
    store = DataCatalog(
        spark, write_dataset(tmp_path, map(ingested_row, pickups * 2))
    ).new_store()
    refresh.rebuild_clean(store)
    assert (
        dict(collect_sorted_rows(store.clean_trips().groupBy("trip_date").count()))
        == trips_per_day
    )
    assert [
        len(store.clean.read_days([day.isoformat()]).inputFiles())
        for day in trips_per_day
    ] == [1, 3, 1, 1]


def test_scale_parallelism_temporarily_sets_scan_partitions_from_row_count(spark):
    with session.scale_parallelism(spark, 1000 * session.ROWS_PER_TASK):
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "1000"
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None


def test_data_dictionary_counts_are_exact_with_bounded_rows_per_task(
    spark, tmp_path, busy_store
):
    tolls = F.expr(
        "array(0d, -0d, double('nan'), -double('nan'), null)[int(trip_id % 5)]"
    )
    busy_store.ingested.replace(
        busy_store.ingested.read().withColumn("tolls_amount", tolls)
    )
    tasks = capture_tasks(spark, tmp_path, lambda: dictionary.publish(busy_store))
    assert max(task.received for task in tasks) < 4 * SHARE
    assert '"Expand"' not in (tmp_path / "events").read_text()
    dictionary_df = (
        busy_store.table("data_dictionary", dictionary.DICTIONARY_SCHEMA)
        .read()
        .filter("table_name = 'trip_history'")
    )
    counts = collect_sorted_rows(
        dictionary_df, "column_name", "row_count", "null_count", "distinct_count"
    )
    assert {
        ("trip_id", ROWS, 0, ROWS),
        ("tolls_amount", ROWS, ROWS // 5, 2),
        ("taxi_type", ROWS, 0, 1),
    } < set(counts)


def test_rollback_compares_trips_with_bounded_rows_per_task(
    spark, tmp_path, busy_store
):
    def roll_back():
        impact_df = corrections.roll_back(busy_store, "2024-02-01", "2024-02-02")
        assert collect_sorted_rows(impact_df, "trips_removed") == [(ROWS // 5,)] * 5

    assert (
        max(task.received for task in capture_tasks(spark, tmp_path, roll_back))
        < 4 * SHARE
    )


def test_compaction_deduplicates_with_bounded_rows_per_task(
    spark, tmp_path, busy_store
):
    tasks = capture_tasks(spark, tmp_path, lambda: maintenance.compact(busy_store))
    assert max(task.received for task in tasks if task.memory) < 4 * SHARE
    assert busy_store.ingested.read().count() == ROWS
