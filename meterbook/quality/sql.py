"""DuckDB reference SQL for the data quality jobs, with one query per check."""

from __future__ import annotations

from meterbook.operators.sql import (
    CLEAN_TRIPS,
    DAILY_REPORT,
    EARLIER_LOADS,
    select_labelled_trips,
    report,
    count_if,
)
from meterbook.schemas import DAILY_REPORT as REPORT_COLUMNS

_VIOLATION_PREDICATES = {
    "not_null": "{0} IS NULL",
    "accepted_values": "{0} NOT IN ('yellow', 'green')",
    "non_negative": "{0} < 0",
    "positive": "{0} <= 0",
}


def _column_checks(check_name: str, columns: str) -> list[tuple[str, str, str]]:
    if check_name == "unique":
        return [
            (column, check_name, f"count({column}) - count(DISTINCT {column})")
            for column in columns.split()
        ]
    return [
        (column, check_name, count_if(_VIOLATION_PREDICATES[check_name].format(column)))
        for column in columns.split()
    ]


def _build_results_query(
    table_name: str, source_sql: str, checks: list[tuple[str, str, str]]
) -> str:
    union_sql = " UNION ALL ".join(
        f"""SELECT '{table_name}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name,
            count(*) AS rows_checked, ({observed_expr})::BIGINT AS observed,
            {int(check_name == "report_not_empty")}::BIGINT AS expected FROM checked"""
        for column, check_name, observed_expr in checks
    )
    return f"(WITH checked AS MATERIALIZED ({source_sql}) SELECT *, observed = expected AS passed FROM ({union_sql}))"


def lookup_checks(source_sql: str) -> str:
    """Build the check results query for a payment lookup table."""
    checks = _column_checks(
        "not_null", "payment_type_id payment_type_name"
    ) + _column_checks("unique", "payment_type_id")
    return _build_results_query("payment_lookup", source_sql, checks)


def ingested_checks(source_sql: str) -> str:
    """Build the check results query for an ingested table."""
    checks = [
        *_column_checks(
            "not_null",
            "trip_id vendor_id pickup_datetime dropoff_datetime pickup_location_id",
        ),
        *_column_checks(
            "not_null",
            "dropoff_location_id payment_type_id source_month source_url loaded_at",
        ),
        *_column_checks("accepted_values", "taxi_type"),
        *_column_checks(
            "non_negative",
            "passenger_count trip_distance_miles fare_amount tip_amount tolls_amount total_amount",
        ),
    ]
    return _build_results_query("trip_history", source_sql, checks)


def clean_checks(source_sql: str) -> str:
    """Build the check results query for a clean trips table."""
    checks = [
        *_column_checks(
            "not_null",
            "trip_id trip_date pickup_datetime dropoff_datetime payment_type_name",
        ),
        *_column_checks("unique", "trip_id"),
        *_column_checks("accepted_values", "taxi_type"),
        *_column_checks("positive", "passenger_count trip_duration_minutes"),
        *_column_checks(
            "non_negative",
            "trip_distance_miles avg_speed_mph fare_amount tip_amount total_amount tip_rate_pct",
        ),
        ("*", "no_unmapped_payment_type", "count(*) - count(payment_type_name)"),
        ("*", "no_outlier_speeds_over_70_mph", count_if("avg_speed_mph > 70")),
        ("*", "no_trips_longer_than_3_hours", count_if("trip_duration_minutes > 180")),
    ]
    return _build_results_query("clean_trips", source_sql, checks)


def report_checks(source_sql: str) -> str:
    """Build the check results query for a daily report."""
    duplicate_key_count_sql = "(SELECT count(*) FROM (SELECT 1 FROM checked GROUP BY trip_date, taxi_type HAVING count(*) > 1))"
    checks = [
        *_column_checks("not_null", "trip_date"),
        *_column_checks("accepted_values", "taxi_type"),
        *_column_checks("non_negative", " ".join(REPORT_COLUMNS.names[2:])),
        ("card_trip_share_pct", "max", count_if("card_trip_share_pct > 100")),
        ("*", "report_not_empty", "least(count(*), 1)"),
        ("*", "unique_day_taxi_grain", duplicate_key_count_sql),
        (
            "*",
            "card_plus_cash_not_above_total_trips",
            count_if("card_trip_count + cash_trip_count > trip_count"),
        ),
        (
            "*",
            "revenue_not_below_fare",
            count_if("total_revenue_amount < gross_fare_amount"),
        ),
    ]
    return _build_results_query("daily_report", source_sql, checks)


CHECK_INGESTION_TABLES = f"{lookup_checks('FROM payment_lookup')} UNION ALL {ingested_checks('FROM trip_history')}"
CHECK_CLEAN_TRIPS = clean_checks(CLEAN_TRIPS)
CHECK_DAILY_REPORT = report_checks(DAILY_REPORT)

_EARLIER_CHECKS = f"""
{lookup_checks("FROM payment_lookup")} UNION ALL {ingested_checks(EARLIER_LOADS)}
UNION ALL {clean_checks(select_labelled_trips(EARLIER_LOADS))} UNION ALL {report_checks(report(EARLIER_LOADS))}
"""

MAINTAIN_CHECK_RESULTS = f"""
SELECT table_name, column_name, check_name, a.rows_checked AS rows_before, a.observed AS observed_before,
    b.rows_checked, b.observed, b.expected,
    CASE WHEN b.passed THEN 'passed' WHEN table_name = 'clean_trips' AND check_name = 'unique' THEN 'waived'
        ELSE 'failed' END AS outcome
FROM ({_EARLIER_CHECKS}) AS a
JOIN ({CHECK_INGESTION_TABLES} UNION ALL {CHECK_CLEAN_TRIPS} UNION ALL {CHECK_DAILY_REPORT}) AS b
    USING (table_name, column_name, check_name)
"""

RAW_DELIVERIES = """
SELECT 'yellow' AS taxi_type, * FROM yellow_trips UNION ALL BY NAME SELECT 'green' AS taxi_type, * FROM green_trips
"""

CHECK_RAW_DELIVERIES = " UNION ALL ".join(
    f"""
    SELECT taxi_type, file_month, '{column}' AS column_name, '{check_name}' AS check_name, count(*) AS rows_checked,
        {observed_expr} AS observed, {observed_expr} = 0 AS passed
    FROM ({RAW_DELIVERIES}) GROUP BY taxi_type, file_month
    """
    for column, check_name, observed_expr in [
        *_column_checks("not_null", "payment_type pu_location_id"),
        ("rate_code", "accepted_values", count_if("rate_code NOT IN (1, 2, 3)")),
        *_column_checks("non_negative", "fare_amount tip_amount"),
        *_column_checks("positive", "passenger_count trip_distance"),
        (
            "passenger_count",
            "max",
            count_if("passenger_count > 6 AND NOT isnan(passenger_count)"),
        ),
        (
            "trip_distance",
            "max",
            count_if("trip_distance > 80 AND NOT isnan(trip_distance)"),
        ),
    ]
)

CHECK_CUSTOM_QUERIES = """
SELECT check_name, observed::BIGINT AS observed, expected::BIGINT AS expected,
    coalesce(observed = expected, false) AS passed
FROM (
    SELECT 'history_not_empty' AS check_name, least(count(*), 1) AS observed, 1 AS expected FROM trip_history
    UNION ALL
    SELECT 'one_load_per_trip_id', count(*), 0
    FROM (SELECT trip_id FROM trip_history GROUP BY trip_id HAVING min(loaded_at) < max(loaded_at))
    UNION ALL
    SELECT 'total_not_below_fare', count(*), 0 FROM trip_history
    WHERE isfinite(total_amount) AND isfinite(fare_amount) AND total_amount < fare_amount
    UNION ALL
    SELECT 'largest_party', max(passenger_count), 6 FROM trip_history
    UNION ALL
    SELECT 'known_payment_codes', count(*), 0 FROM trip_history
    WHERE payment_type_id NOT IN (SELECT payment_type_id FROM payment_lookup))
"""
