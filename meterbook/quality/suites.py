"""Check suites for the four stored tables (57 checks in total) and functions to save their results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.times import format_utc_now
from meterbook.operators.clean import DEFAULT_LIMITS, Limits, drop_outliers
from meterbook.operators.report import METRIC_COLUMNS, REPORT_KEY
from meterbook.quality.checks import (
    WHOLE_TABLE,
    Check,
    column_checks,
    evaluate,
    no_rows_where,
    not_empty,
    unique_key,
)
from meterbook.quality.custom import QueryCheck, collect_query_values
from meterbook.schemas import BIGINT, DATE, FLEETS, schema
from meterbook.session import materialize, scale_parallelism
from meterbook.sources.store import Store
from meterbook.sources.tables import is_on_dates

# Identifies a check as (table name, column name, check name).
CheckKey = tuple[str, str, str]

_DUPLICATE_IDS_SCHEMA = schema(trip_id=BIGINT, trip_date=DATE, trips=BIGINT)


class CheckResult(NamedTuple):
    """The result of running one check on one table."""

    table_name: str
    column_name: str
    check_name: str
    rows_checked: int
    observed: int | None
    expected: int
    passed: bool

    @property
    def label(self) -> str:
        """The check name and its column, such as ``not_null(trip_id)``."""
        return f"{self.check_name}({self.column_name})"

    @property
    def key(self) -> CheckKey:
        """The key that identifies this check in a waiver."""
        return self.table_name, self.column_name, self.check_name


@dataclass(frozen=True)
class CheckSuite:
    """The data quality checks for one table."""

    table_name: str
    checks: Sequence[Check]

    def evaluate(self, df: DataFrame) -> list[CheckResult]:
        """Run the checks on a DataFrame and return the results."""
        return [
            CheckResult(self.table_name, *row)
            for row in evaluate(df, self.checks).collect()
        ]

    def record(
        self, store: Store, df: DataFrame, run_id: str | None = None
    ) -> list[CheckResult]:
        """Run the checks on a DataFrame, append the results to the store and return them."""
        return _save_results(store, self.evaluate(df), run_id)


def _save_results(
    store: Store, results: list[CheckResult], run_id: str | None
) -> list[CheckResult]:
    run_metadata = {"run_id": run_id, "checked_at": format_utc_now()}
    store.check_results.append(result._asdict() | run_metadata for result in results)
    return results


LOOKUP_SUITE = CheckSuite(
    "payment_lookup",
    column_checks(
        {"payment_type_id": ["not_null", "unique"], "payment_type_name": ["not_null"]}
    ),
)

INGESTED_SUITE = CheckSuite(
    "trip_history",
    column_checks(
        {
            "trip_id": ["not_null"],
            "taxi_type": [("accepted_values", FLEETS)],
            "vendor_id": ["not_null"],
            "pickup_datetime": ["not_null"],
            "dropoff_datetime": ["not_null"],
            "pickup_location_id": ["not_null"],
            "dropoff_location_id": ["not_null"],
            "passenger_count": ["non_negative"],
            "trip_distance_miles": ["non_negative"],
            "payment_type_id": ["not_null"],
            "fare_amount": ["non_negative"],
            "tip_amount": ["non_negative"],
            "tolls_amount": ["non_negative"],
            "total_amount": ["non_negative"],
            "source_month": ["not_null"],
            "source_url": ["not_null"],
            "loaded_at": ["not_null"],
        }
    ),
)


@cache
def clean_suite(limits: Limits) -> CheckSuite:
    """Return the check suite for a clean table built with the given outlier limits."""
    column_rules = {
        "trip_id": ["not_null", "unique"],
        "trip_date": ["not_null"],
        "taxi_type": [("accepted_values", FLEETS)],
        "pickup_datetime": ["not_null"],
        "dropoff_datetime": ["not_null"],
        "passenger_count": ["positive"],
        "trip_distance_miles": ["non_negative"],
        "trip_duration_minutes": ["positive"],
        "avg_speed_mph": ["non_negative"],
        "payment_type_name": ["not_null"],
        "fare_amount": ["non_negative"],
        "tip_amount": ["non_negative"],
        "total_amount": ["non_negative"],
        "tip_rate_pct": ["non_negative"],
    }
    table_checks = [
        no_rows_where("no_unmapped_payment_type", "payment_type_name IS NULL"),
        no_rows_where(
            f"no_outlier_speeds_over_{limits.mph:g}_mph",
            f"avg_speed_mph > {limits.mph}",
        ),
        no_rows_where(
            f"no_trips_longer_than_{limits.minutes / 60:g}_hours",
            f"trip_duration_minutes > {limits.minutes}",
        ),
    ]
    return CheckSuite("clean_trips", column_checks(column_rules) + table_checks)


CLEAN_SUITE = clean_suite(DEFAULT_LIMITS)

REPORT_SUITE = CheckSuite(
    "daily_report",
    [
        *column_checks(
            {"trip_date": ["not_null"], "taxi_type": [("accepted_values", FLEETS)]}
        ),
        *column_checks(dict.fromkeys(METRIC_COLUMNS, ["non_negative"])),
        *column_checks({"card_trip_share_pct": [("max", 100)]}),
        not_empty("report_not_empty"),
        unique_key("unique_day_taxi_grain", *REPORT_KEY),
        no_rows_where(
            "card_plus_cash_not_above_total_trips",
            "card_trip_count + cash_trip_count > trip_count",
        ),
        no_rows_where(
            "revenue_not_below_fare", "total_revenue_amount < gross_fare_amount"
        ),
    ],
)


def all_suites(limits: Limits = DEFAULT_LIMITS) -> tuple[CheckSuite, ...]:
    """Return the suites for all four tables, in table build order."""
    return LOOKUP_SUITE, INGESTED_SUITE, clean_suite(limits), REPORT_SUITE


def validate_check_keys(
    keys: Iterable[Sequence[str]], limits: Limits = DEFAULT_LIMITS
) -> list[CheckKey]:
    """Return the distinct check keys, sorted. Raise ``ValueError`` if a key matches no declared check."""
    declared_keys = {
        (suite.table_name, check.column, check.name)
        for suite in all_suites(limits)
        for check in suite.checks
    }
    requested_keys = set(map(tuple, keys))
    if unknown_keys := sorted(requested_keys - declared_keys):
        raise ValueError(f"There are no such checks: {unknown_keys}.")
    return sorted(requested_keys)


def record_query_checks(
    store: Store,
    checks: Sequence[QueryCheck],
    reference_result: CheckResult,
    run_id: str | None = None,
) -> list[CheckResult]:
    """Run and record custom query checks on the stored tables, using the table name and row count of ``reference_result``."""
    observed_values = collect_query_values(store.spark, store.frames(), checks)
    table_name = reference_result.table_name
    row_count = reference_result.rows_checked
    results = [
        CheckResult(
            table_name,
            WHOLE_TABLE,
            check.name,
            row_count,
            value,
            int(check.expected),
            value == check.expected,
        )
        for check, value in zip(checks, observed_values)
    ]
    return _save_results(store, results, run_id)


def record_ingested_checks(
    store: Store, run_id: str | None = None
) -> list[CheckResult]:
    """Record check results for the entire ingested table, scanning only unchecked rows.

    Every check counts failing rows, and stored rows are immutable. As long as the table stays
    append-only, a daily run can add its counts to the previous totals and avoid a full scan.
    """
    journal = store.journal("trip_history/checked")
    table = store.ingested
    entry_count = len(journal)
    version = table.version()
    labels = [f"{check.name}({check.column})" for check in INGESTED_SUITE.checks]
    last_entry = journal.read(entry_count) if entry_count else None
    unchecked_folders = (
        table.appended_since(last_entry["version"])
        if last_entry and list(last_entry["observed"]) == labels
        else None
    )
    if unchecked_folders is None:
        unchecked_folders = version.folders
        last_entry = {"rows": 0, "observed": dict.fromkeys(labels, 0)}

    results = []
    for delta in INGESTED_SUITE.evaluate(table.scan(unchecked_folders)):
        row_count = last_entry["rows"] + delta.rows_checked
        observed = last_entry["observed"][delta.label] + delta.observed
        results.append(
            delta._replace(
                rows_checked=row_count,
                observed=observed,
                passed=observed == delta.expected,
            )
        )
    totals = {result.label: result.observed for result in results}
    journal.write(
        entry_count + 1,
        {
            "version": version.number,
            "rows": results[0].rows_checked,
            "observed": totals,
        },
    )
    return _save_results(store, results, run_id)


def _count_duplicate_ids(store: Store, trip_count: int) -> int:
    """Count duplicate IDs in the clean trips by incrementally updating a table of their per-day counts.

    Changed days are recounted. For all other days, only the IDs are read, to match against those of
    the changed days. If the changed IDs are small enough to broadcast, the other days are not shuffled.
    """
    table = store.clean
    duplicates_table = store.table("clean_trips_shared_ids", _DUPLICATE_IDS_SCHEMA)
    last_counted_version = duplicates_table.version().built_from.get("clean")
    changed_days = (
        table.days_changed_since(last_counted_version) if last_counted_version else None
    )

    def select_trip_ids(df: DataFrame) -> DataFrame:
        return (
            drop_outliers(df)
            .select("trip_id", "trip_date", F.lit(1).alias("trips"))
            .dropna(subset="trip_id")
        )

    if changed_days is None:
        candidates_df = select_trip_ids(table.read())
    else:
        changed_df = materialize(select_trip_ids(table.read_days(changed_days)), "ids")
        matched_df = select_trip_ids(table.read_other_days(changed_days)).join(
            changed_df, "trip_id", "semi"
        )
        unmatched_df = (
            duplicates_table.read()
            .filter(~is_on_dates("trip_date", changed_days))
            .join(changed_df, "trip_id", "anti")
        )
        candidates_df = changed_df.union(matched_df).union(unmatched_df)
    daily_counts_df = candidates_df.groupBy("trip_id", "trip_date").agg(
        F.sum("trips").alias("trips")
    )
    trips_per_id = F.sum("trips").over(Window.partitionBy("trip_id"))
    with scale_parallelism(store.spark, trip_count):
        duplicates_table.replace(
            daily_counts_df.withColumn("copies", trips_per_id).filter("copies > 1"),
            clean=table.version().number,
        )
    duplicates_df = duplicates_table.read()
    with scale_parallelism(store.spark, duplicates_df.count()):
        return (
            duplicates_df.agg(F.sum("trips") - F.count_distinct("trip_id")).first()[0]
            or 0
        )


def record_clean_checks(
    store: Store, limits: Limits = DEFAULT_LIMITS, run_id: str | None = None
) -> list[CheckResult]:
    """Record check results for the entire clean table, rechecking only the days changed since the last run.

    Failing row counts are stored per day and summed. The results match a full evaluation.
    """
    suite = clean_suite(limits)
    table = store.clean
    journal = store.journal("clean_trips/checked")
    row_checks = [check for check in suite.checks if not check.key]
    labels = [f"{check.name}({check.column})" for check in row_checks]
    entry_count = len(journal)
    last_entry = journal.read(entry_count) if entry_count else None
    changed_days = (
        table.days_changed_since(last_entry["version"])
        if last_entry and last_entry["labels"] == labels
        else None
    )
    if changed_days is None:
        unchecked_df, counts_by_day = table.read(), {}
    else:
        unchecked_df = table.read_days(changed_days)
        counts_by_day = {
            day: last_entry["days"][day]
            for day in last_entry["days"].keys() - changed_days
        }
    for row in evaluate(
        drop_outliers(unchecked_df), row_checks, by=["trip_date"]
    ).collect():
        day_counts = counts_by_day.setdefault(
            str(row.trip_date), {"rows": row.rows_checked}
        )
        if row.observed:
            day_counts[f"{row.check_name}({row.column_name})"] = row.observed
    journal.write(
        entry_count + 1,
        {"version": table.version().number, "labels": labels, "days": counts_by_day},
    )

    totals = sum(map(Counter, counts_by_day.values()), Counter())
    results = []
    totals["unique(trip_id)"] = _count_duplicate_ids(store, totals["rows"])
    for check in suite.checks:
        observed = totals[f"{check.name}({check.column})"]
        key = suite.table_name, check.column, check.name
        results.append(
            CheckResult(
                *key,
                totals["rows"],
                observed,
                check.expected,
                observed == check.expected,
            )
        )
    return _save_results(store, results, run_id)
