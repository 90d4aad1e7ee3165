"""Test that sketch estimates match the exact results within their documented error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meterbook import Store
from meterbook.datasets import HISTORY_CUTOFF
from meterbook.operators.clean import ROUTE_KEY
from meterbook.sketches import bloom, jobs, summaries


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def test_location_percentile_rank_error_is_within_half_a_percent(data):
    groups = data.trips().toArrow().to_pandas().groupby("pickup_location_id")
    estimates = jobs.approx_location_percentiles(data.spark, data.path).collect()
    assert len(estimates) == 3 * groups.ngroups
    for row in estimates:
        values = sorted(groups.get_group(row.pickup_location_id)[row.measure_name])
        assert row.trip_count == (n := len(values))
        for percentile in (50, 90, 99):
            min_rank = math.floor((percentile - 0.5) * n / 100)
            max_rank = math.ceil((percentile + 0.5) * n / 100)
            assert (
                values[max(min_rank, 1) - 1]
                <= row[f"p{percentile}"]
                <= values[min(max_rank, n) - 1]
            )


def test_percentiles_stay_accurate_when_location_exceeds_sketch_capacity(spark):
    trips = spark.range(300_000).select(
        F.lit(1).alias("pickup_location_id"), (F.col("id") * 7 % 300_000).alias("x")
    )
    row = summaries.compute_location_percentiles(trips, ["x"]).first()
    assert (row.p50, row.p90, row.p99) == pytest.approx(
        (150_000, 270_000, 297_000), abs=300
    )


def test_distinct_counts_per_month_overall_and_for_stored_month_range(data, tmp_path):
    history_pdf = data.history().toArrow().to_pandas()

    def assert_close(estimate, subset):
        assert estimate.row_count == len(subset)
        assert estimate.approx_trip_ids == pytest.approx(
            subset.trip_id.nunique(), rel=0.03
        )
        assert estimate.approx_routes == pytest.approx(
            subset.groupby(list(ROUTE_KEY)).ngroups, rel=0.03
        )

    estimates = jobs.approx_distinct_trips(
        data.spark, data.path, str(tmp_path)
    ).collect()
    assert {row.source_month for row in estimates} == {*history_pdf.source_month, "all"}
    for row in estimates:
        assert_close(
            row,
            (
                history_pdf
                if row.source_month == "all"
                else history_pdf[history_pdf.source_month == row.source_month]
            ),
        )

    sketches_df = (
        Store(data.spark, str(tmp_path))
        .table("month_sketches", summaries.MONTHLY_SKETCH_SCHEMA)
        .read()
    )
    range_estimate = summaries.estimate_distinct(
        sketches_df.where(F.col("source_month").between("2024-02", "2024-06"))
    )
    assert_close(
        range_estimate.first(),
        history_pdf[history_pdf.source_month.between("2024-02", "2024-06")],
    )


def test_frequent_routes(data):
    trips = (
        data.trips()
        .where("pickup_location_id != 0 AND dropoff_location_id != 0")
        .toArrow()
        .to_pandas()
    )
    counts = trips.groupby(list(ROUTE_KEY)).size()
    expected = {
        (*route, count, len(trips))
        for route, count in counts.items()
        if count * 500 >= len(trips)
    }
    assert (
        expected
        and set(
            map(tuple, jobs.approx_frequent_routes(data.spark, data.path).collect())
        )
        == expected
    )


def test_already_loaded_rows_are_never_undercounted(data):
    history_pdf = data.history().toArrow().to_pandas()
    existing = history_pdf[history_pdf.loaded_at < HISTORY_CUTOFF]
    incoming = history_pdf[history_pdf.loaded_at >= HISTORY_CUTOFF]
    is_duplicate = incoming.trip_id.isin(existing.trip_id)
    exact_counts = is_duplicate.groupby([incoming.loaded_at, incoming.source_url]).agg(
        ["size", "sum"]
    )
    estimates = jobs.approx_already_loaded(data.spark, data.path).toArrow().to_pandas()
    estimates = estimates.set_index(["loaded_at", "source_url"]).sort_index()
    false_positives = estimates.approx_known_rows - exact_counts["sum"]
    assert estimates.row_count.to_dict() == exact_counts["size"].to_dict()
    assert false_positives.min() >= 0 and false_positives.sum() <= 0.002 * len(incoming)


def test_persisted_bloom_filter_meets_false_positive_rate_on_later_batches(
    spark, store
):
    def make_batch(name: str, first_id: int):
        ids = spark.range(first_id, first_id + 100_000).toDF("trip_id")
        return ids.withColumns({"loaded_at": F.lit(name), "source_url": F.lit("file")})

    with pytest.raises(LookupError):
        bloom.count_probable_duplicates(store, make_batch("too early", 0))
    bloom.write_bloom_filter(store, make_batch("history", 0))
    counts = bloom.count_probable_duplicates(
        Store(spark, store.root),
        make_batch("again", 0).union(make_batch("new", 100_000)),
    )
    duplicates_by_batch = {
        row.loaded_at: row.approx_known_rows for row in counts.collect()
    }
    assert duplicates_by_batch["again"] == 100_000 and duplicates_by_batch["new"] <= 50
