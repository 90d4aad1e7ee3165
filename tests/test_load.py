"""Tests for loading the payment lookup and monthly files. Corrupt files are generated by the tests."""

from __future__ import annotations

import re
from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterbook import DateWindow, MissingColumnError, NothingLoadedError, clean_trips
from meterbook.operators.ingest import LINEAGE_COLUMNS
from meterbook.plans.load import (
    summarize_file_attempts,
    load_files,
    load_lookup,
    load_trips,
    retry_skipped,
)
from meterbook.schemas import FLEETS, INGESTED, PAYMENT_LOOKUP, TIME_COLUMNS
from meterbook.sources import monthly
from meterbook.sources.lookup import default_lookup, write_lookup_csv
from meterbook.sources.tables import Batch
from tests.rows import (
    DEFAULT_PICKUP,
    at,
    make_df,
    write_monthly_file,
    source_row,
    make_source_table,
)
from tests.support import collect_sorted_rows

JANUARY = DateWindow.of("2024-01-01", "2024-01-31")
YEAR = DateWindow.year(2024)
YELLOW_TIME_COLUMNS = TIME_COLUMNS["yellow"]


def cast_columns(table: pa.Table, names, data_type: pa.DataType) -> pa.Table:
    return table.cast(
        pa.schema(
            field.with_type(data_type) if field.name in names else field
            for field in table.schema
        )
    )


def summarize_outcomes(outcomes) -> list[tuple]:
    return [
        (outcome.status, outcome.rows_in_file, outcome.rows_loaded)
        for outcome in outcomes
    ]


def test_lookup_labels_round_trip_through_csv(spark, store, tmp_path):
    labels = [
        "",
        " ",
        " Cash ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\slash",
        '\\"',
        "é漢",
        "#",
        "NULL",
    ]
    labels += ["two\nlines", "cr\r\nlf", "nul,\0"]
    lookup = make_df(
        spark,
        (dict(zip(PAYMENT_LOOKUP.names, entry)) for entry in enumerate(labels)),
        PAYMENT_LOOKUP,
    )
    write_lookup_csv(lookup, str(tmp_path / "codes"))
    for _ in range(2):
        assert collect_sorted_rows(load_lookup(store, str(tmp_path / "codes"))) == list(
            enumerate(labels)
        )


def test_runs_quality_checks_on_custom_lookup_csv(store, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_bytes(
        b"\xef\xbb\xbfpayment_type_id,payment_type_name\r\n1,Cash\r\n1,Card\r\n2,\r\n,Other\r\n"
    )
    assert collect_sorted_rows(load_lookup(store, str(path))) == [
        (None, "Other"),
        (1, "Card"),
        (1, "Cash"),
        (2, None),
    ]
    assert (
        collect_sorted_rows(store.check_results.read(), "observed", "passed")
        == [(1, False)] * 3
    )


@pytest.mark.parametrize(
    "content", ["code,label\n1,Cash\n", "payment_type_id,payment_type_name\none,Cash\n"]
)
def test_malformed_csv_does_not_overwrite_stored_lookup(store, tmp_path, content):
    before = collect_sorted_rows(load_lookup(store))
    (tmp_path / "codes.csv").write_text(content)
    with pytest.raises(monthly.SPARK_ERRORS):
        load_lookup(store, str(tmp_path / "codes.csv"))
    assert len(before) == 6 and collect_sorted_rows(store.lookup.read()) == before


def test_load_normalizes_row_and_adds_lineage(store, source):
    null_fields = {"pu_location_id": None, "payment_type": None}
    row = source_row(
        "2024-01-15 10:00:00.9", passenger_count=2.9, fare_amount=1.005, **null_fields
    )
    path = write_monthly_file(source, "2024-01", make_source_table(row))
    ingested = load_trips(store, source, JANUARY)
    _, *values, loaded_at = ingested.first()
    timestamps = ["2024-01-15 10:00:00", "2024-01-15 10:15:00"]
    assert values == [
        "yellow",
        1,
        *timestamps,
        0,
        200,
        2,
        3.0,
        0,
        1.005,
        4.0,
        0.0,
        24.0,
        "2024-01",
        str(path),
    ]
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", loaded_at)
    assert ingested.schema == INGESTED
    assert collect_sorted_rows(store.check_results.read(), "passed") == [(True,)] * 17


def test_validation_rules_at_boundary_values(store, source):
    valid_cases = [
        {"pickup": "2024-01-01 00:00:00"},
        {"pickup": "2024-01-31 23:59:59.999999"},
        {"seconds": 0.5},
        {"passenger_count": 0.5},
        {"trip_distance": 0.0, "fare_amount": -0.0, "total_amount": 0.0},
    ]
    invalid_cases = [
        {"pickup": "2023-12-31 23:59:59"},
        {"pickup": "2024-02-01 00:00:00"},
        {"seconds": 0},
    ]
    invalid_cases += [{name: None} for name in YELLOW_TIME_COLUMNS] + [
        {"vendorid": 0},
        {"vendorid": None},
        {"passenger_count": 0},
    ]
    measures = (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
    )
    invalid_cases += [
        {name: value} for name in measures for value in (None, nan, inf, -0.01)
    ]
    rows = [
        source_row(pu_location_id=i, **overrides)
        for i, overrides in enumerate(valid_cases + invalid_cases)
    ]
    write_monthly_file(source, "2024-01", make_source_table(*rows))
    assert summarize_outcomes(load_files(store, source, JANUARY)) == [
        ("loaded", len(rows), len(valid_cases))
    ]
    assert collect_sorted_rows(store.ingested.read(), "pickup_location_id") == [
        (i,) for i in range(len(valid_cases))
    ]


def test_reads_only_requested_months_and_fleets(store, source):
    write_monthly_file(source, "2024-01", make_source_table(source_row()))
    # Either of these would fail the load if it were opened.
    write_monthly_file(source, "2024-02", pa.table({"other": [1]}))
    write_monthly_file(source, "2024-01", pa.table({"other": [1]}), "green")
    assert summarize_outcomes(load_files(store, source, JANUARY)) == [("loaded", 1, 1)]


def test_schema_variants_normalize_to_same_row(spark, store, source):
    base = make_source_table(source_row())
    id_columns = ("vendorid", "pu_location_id", "do_location_id", "payment_type")
    schema_variants = [
        base,
        base.rename_columns(
            dict(zip(id_columns, ("VendorID", "PULocationID", "DOLocationID")))
        ),
        base.rename_columns({"vendorid": "vendor_id"}).append_column("VENDORID", [[7]]),
        make_source_table(source_row(vendorid=7)).append_column("VendorID", [[1]]),
        cast_columns(base, id_columns, pa.float64()),
        cast_columns(
            cast_columns(base, id_columns, pa.int32()),
            ["fare_amount"],
            pa.decimal128(9, 2),
        ),
        cast_columns(base, YELLOW_TIME_COLUMNS, pa.timestamp("us", "UTC")),
        cast_columns(base, YELLOW_TIME_COLUMNS, pa.timestamp("ns")),
        cast_columns(base, YELLOW_TIME_COLUMNS, pa.timestamp("ms")),
        cast_columns(base, base.column_names, pa.string()),
        base.drop_columns("tolls_amount").append_column("airport_fee", pa.nulls(1)),
    ]
    for month, table in zip(YEAR.months, schema_variants):
        write_monthly_file(source, month, table)
    load_files(store, source, YEAR)
    rows = collect_sorted_rows(store.ingested.read().drop(*LINEAGE_COLUMNS))
    assert len(rows) == len(schema_variants) and len(set(rows)) == 1
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_null_does_not_fall_back_to_lower_priority_column_alias(store, source):
    table_with_alias = make_source_table(
        source_row(vendorid=None), source_row()
    ).append_column("vendor_id", [[5, 5]])
    write_monthly_file(source, "2024-01", table_with_alias)
    load_files(store, source, JANUARY)
    assert collect_sorted_rows(store.ingested.read(), "vendor_id") == [(1,)]


def test_loads_directory_of_arbitrarily_named_part_files(store, tmp_path):
    source = tmp_path / "old yellow_tripdata_1999-09 é%20"
    folder = source / monthly.file_name("green", "2024-01")
    folder.mkdir(parents=True)
    for name in ("part-0.parquet", "green_tripdata_extra.parquet"):
        pq.write_table(
            make_source_table(source_row(fleet="green"), fleet="green"), folder / name
        )
    assert summarize_outcomes(load_files(store, f"{source}/", JANUARY, "green")) == [
        ("loaded", 2, 2)
    ]
    assert (
        collect_sorted_rows(store.ingested.read(), "source_month", "source_url")
        == [("2024-01", str(folder))] * 2
    )


def test_bad_files_are_skipped_and_reported(store, source):
    table = make_source_table(source_row(), source_row(vendorid=0))
    write_monthly_file(source, "2024-01", table)
    truncated_path = write_monthly_file(source, "2024-03", table)
    truncated_path.write_bytes(
        truncated_path.read_bytes()[: truncated_path.stat().st_size // 2]
    )
    write_monthly_file(source, "2024-04", table).write_bytes(b"")
    write_monthly_file(source, "2024-05", table.slice(0, 0))
    write_monthly_file(source, "2024-06", table.drop_columns("vendorid"))
    expected = [
        ("loaded", 2, 1),
        ("missing", None, 0),
        ("unreadable", None, 0),
        ("unreadable", None, 0),
        ("no_usable_rows", 0, 0),
        ("no_usable_rows", 2, 0),
    ]
    assert (
        summarize_outcomes(
            load_files(store, source, DateWindow.of("2024-01-01", "2024-06-30"))
        )
        == expected
    )
    assert (
        summarize_outcomes(store.file_outcomes.read().orderBy("source_month").collect())
        == expected
    )
    assert store.ingested.read().count() == 1


def test_skips_entire_file_with_valid_footer_and_corrupt_data_page(store, source):
    write_monthly_file(source, "2024-01", make_source_table(source_row()))
    path = Path(source, monthly.file_name("yellow", "2024-02"))
    trips = make_source_table(
        *(source_row(at(DEFAULT_PICKUP) + timedelta(minutes=i)) for i in range(200))
    )
    pq.write_table(trips, path, row_group_size=100)
    page_offset = pq.read_metadata(path).row_group(1).column(1).data_page_offset
    with path.open("r+b") as file:
        file.seek(page_offset)
        file.write(b"\xff" * 40)
    outcomes = load_files(store, source, DateWindow.of("2024-01-01", "2024-02-29"))
    assert summarize_outcomes(outcomes) == [("loaded", 1, 1), ("unreadable", None, 0)]
    assert store.ingested.read().count() == 1


@pytest.mark.parametrize(
    "content", [b"PAR1 cut short", b""], ids=["cut part", "empty part"]
)
def test_skips_entire_directory_with_corrupt_part_file(store, source, content):
    write_monthly_file(source, "2024-01", make_source_table(source_row()))
    folder = Path(source, monthly.file_name("yellow", "2024-02"))
    folder.mkdir()
    pq.write_table(make_source_table(source_row()), folder / "part-0.parquet")
    (folder / "part-1.parquet").write_bytes(content)
    outcomes = load_files(store, source, DateWindow.of("2024-01-01", "2024-02-29"))
    assert summarize_outcomes(outcomes) == [("loaded", 1, 1), ("unreadable", None, 0)]


def test_executor_failure_is_not_classified_as_file_corruption():
    assert not monthly.get_corruption_reason(
        RuntimeError("ExecutorLostFailure (executor 7 exited)")
    )


def test_missing_timestamp_column_fails_load(store, source):
    write_monthly_file(source, "2024-01", make_source_table(source_row()))
    write_monthly_file(
        source,
        "2024-02",
        make_source_table(source_row()).drop_columns(YELLOW_TIME_COLUMNS[1]),
    )
    with pytest.raises(MissingColumnError, match="tpep_dropoff_datetime.*2024-02"):
        load_files(store, source, YEAR)
    assert store.ingested.version().number == 0


def test_empty_full_refresh_preserves_existing_rows(store, source):
    write_monthly_file(source, "2024-01", make_source_table(source_row()))
    load_files(store, source, JANUARY)
    with pytest.raises(NothingLoadedError) as exc_info:
        load_files(
            store,
            source,
            DateWindow.of("2024-01-20", "2024-01-21"),
            FLEETS,
            full_refresh=True,
        )
    assert summarize_outcomes(exc_info.value.outcomes) == [
        ("no_usable_rows", 1, 0),
        ("missing", None, 0),
    ]
    assert store.ingested.read().count() == 1


def test_load_is_idempotent_only_for_same_batch(store, source):
    write_monthly_file(source, "2024-01", make_source_table(source_row()))
    for batch in (None, None, Batch("nightly"), Batch("nightly")):
        load_files(store, source, JANUARY, batch=batch)
    assert store.ingested.read().count() == 3


def test_rejects_year_10000_dropoff_without_failing_pipeline(spark, store, source):
    table = make_source_table(source_row(), source_row())
    dropoffs = pa.array(
        [table[YELLOW_TIME_COLUMNS[1]][0].value, 253_402_304_400 * 10**6],
        pa.timestamp("us"),
    )
    write_monthly_file(
        source, "2024-01", table.set_column(2, YELLOW_TIME_COLUMNS[1], dropoffs)
    )
    assert summarize_outcomes(load_files(store, source, JANUARY)) == [("loaded", 2, 1)]
    assert clean_trips(store.ingested.read(), default_lookup(spark)).count() == 1


def test_retry_loads_skipped_files_exactly_once_and_preserves_skip_reasons(
    store, source, monkeypatch
):
    valid_table = make_source_table(source_row())
    loaded_path = write_monthly_file(source, "2024-01", valid_table)
    write_monthly_file(source, "2024-03", valid_table).write_bytes(
        b"PAR1 cut short on purpose"
    )
    write_monthly_file(source, "2024-04", valid_table.slice(0, 0))
    write_monthly_file(
        source,
        "2024-05",
        make_source_table(source_row(vendorid=0), source_row(passenger_count=0)),
    )
    load_files(store, source, DateWindow.of("2024-01-01", "2024-05-31"))
    for month in ("2024-02", "2024-03"):
        write_monthly_file(source, month, valid_table)
    # This invalid schema would fail the retry if it reread the already loaded file.
    pq.write_table(pa.table({"other": [1]}), loaded_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.ingested, "commit", lambda *_, **__: 1 / 0)
        retry_skipped(store)
    assert [outcome.rows_loaded for outcome in retry_skipped(store)] == [1, 1, 0, 0]
    assert [outcome.reason for outcome in retry_skipped(store)] == [
        "empty",
        "bad_passengers",
    ]

    attempts = collect_sorted_rows(
        summarize_file_attempts(store),
        "source_month",
        "first_reason",
        "final_reason",
        "row_count",
        "first_error",
    )
    assert [row[1:4] for row in attempts] == [
        (None, None, 1),
        ("missing", None, 1),
        ("unreadable", None, 1),
        ("empty", "empty", 0),
        ("bad_passengers", "bad_passengers", 0),
    ]
    assert "not a Parquet file" in attempts[2][-1]
