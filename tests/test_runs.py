"""End-to-end tests for pipeline runs, backfills and restarts. Crashes are simulated by raising an exception."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

import meterbook
from meterbook import ChecksFailedError, NothingLoadedError, Store
from meterbook.__main__ import main
from meterbook.plans import runs
from meterbook.plans.maintenance import (
    compare_reconciliations,
    complete_lookup,
    reconcile_monthly_totals,
)
from meterbook.sources import monthly
from tests.rows import (
    history,
    ingested_row,
    write_monthly_file,
    source_row,
    make_source_table,
)
from tests.support import collect_sorted_rows

QUARTER = ("2024-01-01", "2024-03-31")


class SimulatedCrash(Exception):
    pass


def simulate_crash(*_, **__):
    raise SimulatedCrash


def crash_in_march(month: str) -> None:
    if month == "2024-03":
        raise SimulatedCrash


@pytest.fixture
def files(source):
    """Write source files with January and March trips, including one January trip in the March file."""
    write_monthly_file(
        source,
        "2024-01",
        make_source_table(source_row(), source_row("2024-01-16 09:00:00")),
    )
    write_monthly_file(
        source,
        "2024-03",
        make_source_table(
            source_row("2024-03-05 09:00:00"), source_row("2024-01-20 09:00:00")
        ),
    )
    write_monthly_file(
        source,
        "2024-01",
        make_source_table(source_row(fleet="green", payment_type=99), fleet="green"),
        "green",
    )
    return source


def collect_report_counts(store: Store) -> list[tuple]:
    return [
        (str(day)[5:], taxi_type, trip_count)
        for day, taxi_type, trip_count, *_ in store.daily_report().collect()
    ]


def get_stage_statuses(run: runs.Run) -> list[str]:
    return [run.outcome(stage).status for stage in runs.STAGES]


def test_run_builds_and_validates_all_tables_for_default_taxi_type(store, files):
    run = meterbook.run(files, store, *QUARTER)
    assert collect_report_counts(store) == [
        (day, "yellow", 1) for day in ("01-15", "01-16", "01-20", "03-05")
    ]
    assert get_stage_statuses(run) == ["passed"] * 4
    assert (
        collect_sorted_rows(store.check_results.read(), "run_id", "passed")
        == [(run.run_id, True)] * 57
    )
    assert meterbook.last_run(store) == run


@pytest.mark.parametrize(
    "arguments",
    [("2024-02-01", "2024-01-01"), ("soon", "2024-01-01"), (*QUARTER, ["blue"])],
)
def test_invalid_arguments_are_rejected_before_any_write(
    store, files, tmp_path, arguments
):
    with pytest.raises(ValueError):
        meterbook.run(files, store, *arguments)
    assert not (tmp_path / "store").exists()


def test_rerun_appends_ingested_rows_without_duplicating_clean_trips(store, files):
    meterbook.run(files, store, *QUARTER)
    before_df = reconcile_monthly_totals(store)
    meterbook.run(files, store, "2024-01-15", "2024-01-15")
    assert collect_sorted_rows(
        compare_reconciliations(before_df, reconcile_monthly_totals(store))
    ) == [
        ("yellow", "2024-01", 3, 4, 3, 3, 72.0),
        ("yellow", "2024-03", 1, 1, 1, 1, 24.0),
    ]
    assert store.clean.version().changed_days == ["2024-01-15"]


def test_full_refresh_removes_other_months_and_taxi_types(spark, store, files):
    store.ingested.append(
        history(spark, ingested_row("2023-06-01 08:00:00", taxi_type="green"))
    )
    meterbook.run(files, store, *QUARTER)
    meterbook.run(files, store, "2024-03-01", "2024-03-31", full_refresh=True)
    assert collect_report_counts(store) == [("03-05", "yellow", 1)]
    with pytest.raises(NothingLoadedError):
        meterbook.run(files, store, "2024-02-01", "2024-02-29", full_refresh=True)
    assert (store.ingested.read().count(), collect_report_counts(store)) == (
        1,
        [("03-05", "yellow", 1)],
    )


def test_failed_check_blocks_run_until_lookup_is_complete(spark, store, files):
    with pytest.raises(ChecksFailedError, match="no_unmapped_payment_type") as exc_info:
        meterbook.run(files, store, *QUARTER, ["green"])
    assert get_stage_statuses(exc_info.value.run) == [
        "passed",
        "passed",
        "failed",
        "skipped",
    ]
    assert collect_sorted_rows(
        runs.stage_outcomes(store).drop("run_id", "attempt")
    ) == [
        ("clean", "failed", 1, 2),
        ("ingest", "passed", 1, 0),
        ("lookup", "passed", 6, 0),
        ("report", "skipped", None, None),
    ]
    assert store.report.version().number == 0
    assert store.check_results.read().count() == 3 + 17 + 18

    store.lookup.replace(complete_lookup(store.lookup.read(), store.ingested.read()))
    assert (
        get_stage_statuses(meterbook.resume(Store(spark, store.root))) == ["passed"] * 4
    )
    report_attempts = runs.stage_outcomes(store).filter("stage = 'report'")
    assert collect_sorted_rows(report_attempts, "attempt", "status") == [
        (1, "skipped"),
        (2, "passed"),
    ]
    assert store.ingested.version().number == 1
    assert collect_sorted_rows(store.clean_trips(), "payment_type_name") == [
        ("Unlisted",)
    ]


def test_custom_check_blocks_its_stage_even_after_restart(spark, store, files):
    custom_check = meterbook.QueryCheck(
        "both_fleets", "SELECT count(DISTINCT taxi_type) FROM trip_history", 2
    )
    with pytest.raises(ValueError, match="staging"):
        meterbook.run(files, store, *QUARTER, own_checks={"staging": [custom_check]})
    with pytest.raises(ChecksFailedError, match=r"both_fleets\(\*\) observed 1"):
        meterbook.run(files, store, *QUARTER, own_checks={"ingest": [custom_check]})
    with pytest.raises(ChecksFailedError, match="both_fleets"):
        meterbook.resume(Store(spark, store.root))
    failed_checks = collect_sorted_rows(
        store.check_results.read().filter("NOT passed"), "table_name", "rows_checked"
    )
    assert failed_checks == [("trip_history", 4)] * 2
    assert store.clean.version().number == 0


def test_non_blocking_run_records_failed_check_and_continues(store, files):
    run = meterbook.run(files, store, *QUARTER, ["green"], blocking=False)
    assert get_stage_statuses(run) == ["passed", "passed", "failed", "passed"]
    assert collect_report_counts(store) == [("01-15", "green", 1)]


def test_crash_after_append_does_not_duplicate_rows_on_resume(
    spark, store, files, monkeypatch
):
    original_load_files = runs.load_files
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            runs,
            "load_files",
            lambda *args, **kwargs: simulate_crash(
                original_load_files(*args, **kwargs)
            ),
        )
        meterbook.run(files, store, *QUARTER)
    assert get_stage_statuses(meterbook.last_run(store)) == [
        "passed",
        "skipped",
        "skipped",
        "skipped",
    ]
    meterbook.resume(Store(spark, store.root))
    assert (store.ingested.read().count(), len(collect_report_counts(store))) == (4, 4)


def test_resumed_backfill_loads_each_month_once(spark, store, files):
    with pytest.raises(SimulatedCrash):
        meterbook.backfill(
            files, store, "2024-01-01", "2024-04-30", on_month_written=crash_in_march
        )
    assert meterbook.last_run(store).months_done == ["2024-01", "2024-02"]

    # This February row would show up in the result if a completed month were read again.
    write_monthly_file(
        files, "2024-02", make_source_table(source_row("2024-02-02 09:00:00"))
    )
    write_monthly_file(
        files, "2024-04", make_source_table(source_row("2024-04-04 09:00:00"))
    )
    meterbook.resume(Store(spark, store.root))
    assert collect_sorted_rows(
        reconcile_monthly_totals(store), "trip_month", "row_count", "trip_count"
    ) == [
        ("2024-01", 2, 2),
        ("2024-03", 1, 1),
        ("2024-04", 1, 1),
    ]


def test_storage_error_fails_backfill_and_resume_loads_failed_month(
    spark, store, files, monkeypatch
):
    timeout = spark._jvm.java.net.SocketTimeoutException("Read timed out")
    original_with_layout = monthly.with_layout
    spark_error = spark._jvm.org.apache.spark.SparkException(
        "[FAILED_READ_FILE.NO_HINT] Encountered error", timeout
    )

    def time_out_in_march(session, file):
        if file.month == "2024-03":
            raise Py4JJavaError("staged timeout", spark_error)
        return original_with_layout(session, file)

    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError):
        patch.setattr(monthly, "with_layout", time_out_in_march)
        meterbook.backfill(files, store, *QUARTER)
    meterbook.resume(store)
    assert collect_sorted_rows(
        reconcile_monthly_totals(store), "trip_month", "row_count"
    ) == [("2024-01", 2), ("2024-03", 1)]


def test_empty_backfill_fails_with_no_completed_months(store, tmp_path):
    with pytest.raises(NothingLoadedError, match="missing"):
        meterbook.backfill(str(tmp_path / "nowhere"), store, *QUARTER)
    assert meterbook.last_run(store).months_done == []


def test_only_waived_checks_are_non_blocking(store, files):
    with pytest.raises(ValueError, match="no such checks"):
        meterbook.run(
            files, store, *QUARTER, waived=[("clean_trips", "trip_id", "sorted")]
        )
    with pytest.raises(
        ChecksFailedError, match=r"'clean': not_null\(payment_type_name\) observed 1\.$"
    ):
        meterbook.run(
            files,
            store,
            *QUARTER,
            ["green"],
            waived=[("clean_trips", "*", "no_unmapped_payment_type")],
        )
    assert (
        main(
            [
                "resume",
                "--store",
                store.root,
                "--waive",
                "clean_trips",
                "payment_type_name",
                "not_null",
            ]
        )
        == 0
    )
    assert collect_report_counts(store) == [("01-15", "green", 1)]


def test_cli_reports_failure_and_resumes(store, files, tmp_path):
    store_args = ["--store", store.root]
    assert (main(["resume", *store_args]), main(["compact", *store_args])) == (1, 1)
    window_args = ["--start", QUARTER[0], "--end", QUARTER[1]]
    assert (
        main(["run", *store_args, "--source", files, *window_args, "--fleets", "green"])
        == 1
    )
    lookup_csv = Path(tmp_path, "codes.csv")
    assert main(["resume", *store_args, "--lookup-csv", str(lookup_csv)]) == 1
    lookup_csv.write_text("payment_type_id,payment_type_name\n99,Cash\n")
    assert main(["resume", *store_args, "--lookup-csv", str(lookup_csv)]) == 0
    assert main(["compact", *store_args]) == 0
    assert collect_sorted_rows(store.daily_report(), "cash_trip_count") == [(1,)]
