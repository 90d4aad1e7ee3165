"""Scalability tests for predicate pushdown, column pruning, shuffles and skew handling."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterbook import DateWindow, clean_trips
from meterbook.audits.jobs import net_revenue_report
from meterbook.operators import ingest
from meterbook.operators.joins import join_summary
from meterbook.reports.jobs import year_over_year_report
from meterbook.session import (
    checkpoint,
    materialize,
    session_settings,
    shared_folder,
    scale_shuffle_partitions,
)
from meterbook.sources import monthly
from meterbook.steps.cleaning import order_report
from meterbook.steps.loading import harmonize
from tests.rows import write_monthly_file, source_row, make_source_table
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


def test_loading_pushes_down_date_filter_without_shuffling(spark, source):
    window = DateWindow.of("2024-01-15", "2024-02-15")
    for month in window.months:
        write_monthly_file(source, month, make_source_table(source_row()))
    files = monthly.inspect_footers(
        spark, monthly.plan_files(source, window, ["yellow"])
    )
    loadable_df = ingest.filter_loadable_rows(monthly.scan_files(spark, files), window)
    plan = get_physical_plan(ingest.to_ingested(loadable_df, F.lit(""), F.lit("")))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-15T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2024-02-16T00:00)" in plan
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|meter_note", plan)


def test_cleaning_prunes_scan_and_shuffles_once_after_partial_deduplication(sample):
    plan = get_physical_plan(clean_trips(sample.history(), sample.lookup()))
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert "BroadcastHashJoin" in plan and "LessThanOrEqual(passenger_count,6)" in plan
    assert not re.search("Python|source_url|vendor_id", plan)


@pytest.mark.parametrize(
    "job", [year_over_year_report, net_revenue_report, order_report, harmonize]
)
def test_generated_methods_stay_within_jit_size_limit(sample, job, capsys):
    with session_settings(sample.spark, {"spark.sql.adaptive.enabled": "false"}):
        job(sample.spark, sample.path).explain("codegen")
    sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert 0 < max(sizes) <= 8000


def test_cleaning_skips_broadcast_when_lookup_is_too_large(awkward):
    expected = collect_sorted_rows(clean_trips(awkward.history(), awkward.lookup()))
    with session_settings(
        awkward.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        trips = clean_trips(awkward.history(), awkward.lookup())
        assert collect_sorted_rows(
            trips
        ) == expected and "Broadcast" not in get_physical_plan(trips)


def test_skewed_key_is_split_when_summary_cannot_be_broadcast(spark):
    # Scale the thresholds down to match the test data size.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    skewed_df = spark.range(300_000, numPartitions=16).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 1000)")
    )
    with session_settings(spark, settings):
        joined_df = materialize(
            join_summary(skewed_df, skewed_df.groupBy("key").count(), "key"), "test"
        )
    rows_per_task = joined_df.groupBy("_metadata.file_name").count()
    assert rows_per_task.agg(F.max("count")).first()[0] < 30_000


@pytest.mark.parametrize(
    ("input_bytes", "partitions"), [(2**20, "8"), (2**40, "4096"), (2**50, "100000")]
)
def test_shuffle_partitions_scale_with_input_size_and_reset_on_exit(
    spark, input_bytes, partitions
):
    with scale_shuffle_partitions(spark, input_bytes):
        assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("master", ["yarn", "spark://cluster:7077"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = shared_folder(spark)
    assert all(
        folder in file for file in materialize(spark.range(3), "test").inputFiles()
    )
    assert (
        checkpoint(spark.range(3)).count() == 3
        and folder in spark.sparkContext.getCheckpointDir()
    )
