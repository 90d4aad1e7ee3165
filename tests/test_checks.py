"""Tests that every data quality check can fail and that invalid check definitions are rejected."""

from __future__ import annotations

from math import inf, nan

import pytest

from meterbook import schemas
from meterbook.quality import suites
from meterbook.quality.checks import column_check, column_checks, evaluate
from meterbook.quality.custom import QueryCheck, evaluate_queries
from meterbook.schemas import DOUBLE, STRING, schema
from tests.rows import make_df, history, ingested_row
from tests.support import collect_sorted_rows

SUITES = [
    pytest.param(suites.LOOKUP_SUITE, schemas.PAYMENT_LOOKUP, 3, id="lookup"),
    pytest.param(suites.INGESTED_SUITE, schemas.INGESTED, 17, id="ingested"),
    pytest.param(suites.CLEAN_SUITE, schemas.CLEAN_TRIPS, 18, id="clean"),
    pytest.param(suites.REPORT_SUITE, schemas.DAILY_REPORT, 19, id="report"),
]

ABOVE_MAX_VALUES = {
    "avg_speed_mph": 70.01,
    "trip_duration_minutes": 181,
    "card_trip_share_pct": 100.01,
    "cash_trip_count": 1,
    "gross_fare_amount": 1.0,
}


@pytest.mark.parametrize(("suite", "columns", "size"), SUITES)
def test_every_declared_check_can_fail(spark, store, suite, columns, size):
    numeric_columns = [
        field.name
        for field in columns
        if field.dataType in (schemas.BIGINT, schemas.INT, DOUBLE)
    ]
    negative_row = dict.fromkeys(numeric_columns, -1) | {"taxi_type": "Yellow"}
    results = suite.record(
        store,
        make_df(spark, [{}, negative_row, negative_row | ABOVE_MAX_VALUES], columns),
    )
    assert [result.check_name for result in results if result.passed] in (
        [],
        ["report_not_empty"],
    )
    assert {result.rows_checked for result in results} == {3}
    assert len(results) == size
    assert collect_sorted_rows(
        store.check_results.read(), *schemas.CHECK_RESULTS.names
    ) == sorted(results)


@pytest.mark.parametrize(("suite", "columns", "size"), SUITES)
def test_empty_table_fails_only_not_empty_check(spark, store, suite, columns, size):
    results = suite.record(store, make_df(spark, [], columns))
    assert [(result.rows_checked, result.observed) for result in results] == [
        (0, 0)
    ] * size
    assert all(
        result.passed != (result.check_name == "report_not_empty") for result in results
    )


def test_ingested_checks_scan_incrementally_and_report_on_full_table(
    spark, store, monkeypatch
):
    folder_counts, scan = [], store.ingested.scan
    monkeypatch.setattr(
        store.ingested,
        "scan",
        lambda folders: folder_counts.append(len(folders)) or scan(folders),
    )
    for write, fare in (
        (store.ingested.append, -1.0),
        (store.ingested.append, 1.0),
        (store.ingested.replace, 1.0),
    ):
        write(history(spark, ingested_row(fare_amount=fare)))
        assert suites.record_ingested_checks(store) == suites.INGESTED_SUITE.evaluate(
            scan(store.ingested.version().folders)
        )
    assert folder_counts == [1, 1, 1]


def test_null_violates_only_not_null_and_nan_violates_no_checks(spark):
    values = [None, None, nan, nan, -inf, -0.0, 0.0, 5.0, inf]
    df = make_df(spark, ({"a.b": value} for value in values), schema(**{"a.b": DOUBLE}))
    checks_with_args = [("max", 5), ("accepted_values", [5])]
    checks = column_checks(
        {"a.b": ["not_null", "unique", "non_negative", "positive", *checks_with_args]}
    )
    observed = dict(collect_sorted_rows(evaluate(df, checks), "check_name", "observed"))
    assert observed == {
        "not_null": 2,
        "unique": 1,
        "non_negative": 1,
        "positive": 3,
        "max": 1,
        "accepted_values": 4,
    }


def test_checks_per_group(spark):
    rows = [{"file": file, "x": 1.0} for file in ("a", "a", "b", None, None, None)]
    results = evaluate(
        make_df(spark, rows, schema(file=STRING, x=DOUBLE)),
        column_checks({"x": ["unique"]}),
        by=["file"],
    )
    assert collect_sorted_rows(results, "file", "rows_checked", "observed") == [
        (None, 3, 2),
        ("a", 2, 1),
        ("b", 1, 0),
    ]


@pytest.mark.parametrize(
    "declaration", [("id", "sorted"), ("id", "max"), ("id", "positive", 3)]
)
def test_rejects_invalid_check_declaration(declaration):
    with pytest.raises(ValueError):
        column_check(*declaration)


def test_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="fare"):
        evaluate(spark.range(1), [column_check("fare", "positive")])


def test_query_checks(spark):
    checks = [
        QueryCheck("a truth value", "SELECT count(*) > 0 FROM numbers;", 1),
        QueryCheck(
            "b braces and a comment",
            "SELECT count(*) FROM numbers WHERE id RLIKE '^[0-9]{2}$' -- tens",
            2,
        ),
        QueryCheck(
            "c its own WITH",
            "WITH top AS (SELECT max(id) AS id FROM numbers) SELECT id FROM top",
            10,
        ),
        QueryCheck("d null", "SELECT max(id) FROM numbers WHERE id < 0", 0),
    ]
    results = evaluate_queries(spark, {"numbers": spark.range(12)}, checks)
    assert [row[1:] for row in collect_sorted_rows(results)] == [
        (1, 1, True),
        (2, 2, True),
        (11, 10, False),
        (None, 0, False),
    ]
    assert not spark.catalog.tableExists("numbers")


@pytest.mark.parametrize(
    "query",
    [
        "SELECT id FROM numbers",
        "SELECT id FROM numbers WHERE id < 0",
        "SELECT min(id), max(id) FROM numbers",
        "SELECT avg(id) FROM numbers",
        "SELECT 'zero'",
        "DROP TABLE numbers",
    ],
)
def test_rejects_query_without_scalar_integer_result(spark, query):
    with pytest.raises(ValueError, match="suspect"):
        evaluate_queries(
            spark, {"numbers": spark.range(2)}, [QueryCheck("suspect", query, 0)]
        )
