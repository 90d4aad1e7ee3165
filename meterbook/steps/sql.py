"""DuckDB SQL reference queries for the output of each individual step."""

from __future__ import annotations

from meterbook.operators.sql import (
    TRIP_CANDIDATES,
    DAILY_REPORT,
    DELIVERIES,
    INGESTED_DELIVERIES,
    LABELLED_TRIPS,
    PARSED_TEXT,
    TRIP_KEY,
    TRIPS,
    VALID,
    exact_sum,
    parsed_number,
    parsed_time,
)
from meterbook.quality.sql import (
    CHECK_CLEAN_TRIPS,
    CHECK_DAILY_REPORT,
    CHECK_INGESTION_TABLES,
)

SCAN_WINDOW = "SELECT * FROM yellow_trips WHERE year(tpep_pickup_datetime) = 2025"
RESOLVE_COLUMN = "SELECT vendorid, vendor_id, vendorid AS resolved FROM text_trips"
COERCE_NUMERIC = f"SELECT fare_amount AS spelling, {parsed_number('spelling')} AS parsed FROM text_trips"
COERCE_TIMESTAMP = f"SELECT tpep_pickup_datetime AS spelling, {parsed_time('spelling')} AS parsed FROM text_trips"
HARMONIZE = PARSED_TEXT
UNION_SOURCES = f"SELECT * EXCLUDE (surcharge_amount) FROM ({DELIVERIES})"
DROP_MISSING_TIMES = f"{UNION_SOURCES} WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
FILTER_WINDOW = f"{UNION_SOURCES} WHERE year(pickup_datetime) = 2025"
FILTER_VALID = f"{UNION_SOURCES} WHERE {VALID}"
FILL_DEFAULTS = f"""
SELECT taxi_type, pickup_datetime, dropoff_datetime, coalesce(COLUMNS('^vendor_id$|_location_id$'), 0),
    coalesce(trunc(passenger_count), 0)::BIGINT AS passenger_count,
    coalesce(COLUMNS('^trip_distance_miles$|^payment_type_id$|_amount$'), 0), source_month
FROM ({UNION_SOURCES})
"""
FORMAT_SECONDS = f"""
SELECT pickup_datetime, strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS stored_as FROM ({DELIVERIES})
"""
TRIP_ID = f"""
SELECT trip_id, taxi_type, vendor_id, COLUMNS('_datetime$|_location_id$'), fare_amount, total_amount
FROM ({INGESTED_DELIVERIES})
"""
SCAN_TABLE = "SELECT * FROM trip_history"
APPEND_TABLE = SCAN_TABLE
REPLACE_TABLE = f"{SCAN_TABLE} WHERE loaded_at >= '2024-10-01 00:00:00'"

_RANKED = f"""
SELECT {TRIP_KEY}, trip_id, passenger_count, miles AS trip_distance_miles, payment_type_id, fare AS fare_amount,
    tip AS tip_amount
FROM ({TRIP_CANDIDATES})
"""

NORMALIZE_LABEL = (
    "SELECT taxi_type, lower(trim(taxi_type, ' ')) AS normalized FROM trip_history"
)
CAST_STAGING = """
SELECT * EXCLUDE (source_month, source_url, loaded_at) REPLACE (
    lower(trim(taxi_type, ' ')) AS taxi_type, pickup_datetime::TIMESTAMP AS pickup_datetime,
    dropoff_datetime::TIMESTAMP AS dropoff_datetime)
FROM trip_history
"""
FILTER_PLAUSIBLE = _RANKED
DEDUP_TRIPS = f"{_RANKED} WHERE place = 1"
TRIP_DATE = f"SELECT pickup_datetime, trip_date FROM ({TRIP_CANDIDATES})"
DURATION_MINUTES = f"SELECT pickup_datetime, dropoff_datetime, trip_duration_minutes FROM ({TRIP_CANDIDATES})"
ROUND2 = f"SELECT miles AS reported_distance, trip_distance_miles, fare AS reported_fare, fare_amount FROM ({TRIP_CANDIDATES})"
TRIP_SPEED = f"SELECT trip_distance_miles, trip_duration_minutes, avg_speed_mph FROM ({TRIP_CANDIDATES})"
TIP_RATE = f"SELECT tip_amount, fare_amount, tip_rate_pct FROM ({TRIP_CANDIDATES})"
ENRICH_PAYMENT = f"""
SELECT {TRIP_KEY}, payment_type_id, payment_type_name
FROM ({DEDUP_TRIPS}) LEFT JOIN payment_lookup USING (payment_type_id)
"""
FILTER_OUTLIERS = (
    f"SELECT {TRIP_KEY}, trip_duration_minutes, avg_speed_mph FROM ({TRIPS})"
)

_RATIO_COMPONENTS = f"""
SELECT trip_date, taxi_type, sum(trip_duration_minutes)::BIGINT AS total_minutes,
    {exact_sum("tip_amount", "payment_type_name = 'Credit card'")} AS card_tip_amount,
    {exact_sum("fare_amount", "payment_type_name = 'Credit card'")} AS card_fare_amount
FROM ({LABELLED_TRIPS}) GROUP BY ALL
"""


def _build_daily_query(metrics: str) -> str:
    return f"SELECT trip_date, taxi_type, {metrics} FROM ({DAILY_REPORT}) NATURAL JOIN ({_RATIO_COMPONENTS})"


DAILY_TOTALS = _build_daily_query(
    "trip_count, total_passengers, total_distance_miles, total_minutes, avg_trip_duration_minutes, "
    "gross_fare_amount, total_tip_amount, total_revenue_amount"
)
PAYMENT_MIX = _build_daily_query(
    "cash_trip_count, card_trip_count, card_tip_amount, card_fare_amount"
)
BLENDED_SPEED = _build_daily_query("avg_speed_mph")
CARD_TIP_RATE = _build_daily_query("tip_rate_pct_card")
CARD_SHARE = _build_daily_query("card_trip_share_pct")
ORDER_REPORT = DAILY_REPORT


def _build_check_query(check_name: str) -> str:
    results_sql = " UNION ALL ".join(
        [CHECK_INGESTION_TABLES, CHECK_CLEAN_TRIPS, CHECK_DAILY_REPORT]
    )
    return f"SELECT * FROM ({results_sql}) WHERE check_name = '{check_name}'"


CHECK_NOT_NULL = _build_check_query("not_null")
CHECK_UNIQUE = _build_check_query("unique")
CHECK_ACCEPTED_VALUES = _build_check_query("accepted_values")
CHECK_NON_NEGATIVE = _build_check_query("non_negative")
CHECK_POSITIVE = _build_check_query("positive")
CHECK_MAX = _build_check_query("max")
NO_UNMAPPED_PAYMENT_TYPE = _build_check_query("no_unmapped_payment_type")
NO_OUTLIER_SPEEDS_OVER_70_MPH = _build_check_query("no_outlier_speeds_over_70_mph")
NO_TRIPS_LONGER_THAN_3_HOURS = _build_check_query("no_trips_longer_than_3_hours")
REPORT_NOT_EMPTY = _build_check_query("report_not_empty")
UNIQUE_DAY_TAXI_GRAIN = _build_check_query("unique_day_taxi_grain")
CARD_PLUS_CASH_NOT_ABOVE_TOTAL_TRIPS = _build_check_query(
    "card_plus_cash_not_above_total_trips"
)
REVENUE_NOT_BELOW_FARE = _build_check_query("revenue_not_below_fare")
