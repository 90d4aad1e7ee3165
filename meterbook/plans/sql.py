"""DuckDB reference queries for the output of the jobs that maintain a store."""

from __future__ import annotations

from meterbook.operators import sql as core
from meterbook.operators.sql import (
    DELIVERIES,
    EARLIER_LOADS,
    TRIP_KEY,
    VALID,
    ingested,
    select_labelled_trips,
    report,
    select_loadable_rows,
)

CLEAN_TRIPS = core.CLEAN_TRIPS
DAILY_REPORT = core.DAILY_REPORT

_TRIP_VALUES = "trip_id, passenger_count, trip_distance_miles, payment_type_name, fare_amount, tip_amount"

MERGE_CLEAN_TRIPS = f"""
WITH earlier AS MATERIALIZED (SELECT {TRIP_KEY}, {_TRIP_VALUES} FROM ({select_labelled_trips(EARLIER_LOADS)})),
    later AS MATERIALIZED (SELECT {TRIP_KEY}, {_TRIP_VALUES} FROM ({select_labelled_trips()})),
    changes AS (
        SELECT 'insert' AS change_type, * FROM later ANTI JOIN earlier USING ({TRIP_KEY})
        UNION ALL SELECT 'delete', * FROM earlier ANTI JOIN later USING ({TRIP_KEY})
        UNION ALL SELECT 'update', * FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING ({TRIP_KEY}))
SELECT * REPLACE (passenger_count::INT AS passenger_count)
FROM (SELECT {TRIP_KEY}, change_type, {_TRIP_VALUES} FROM changes)
"""

UPSERT_DAILY_REPORT = f"""
SELECT later.*,
    CASE WHEN earlier.trip_count IS NULL THEN 'insert' WHEN earlier = later THEN 'same' ELSE 'update' END
        AS change_type
FROM ({DAILY_REPORT}) AS later LEFT JOIN ({report(EARLIER_LOADS)}) AS earlier
    ON earlier.trip_date = later.trip_date AND earlier.taxi_type = later.taxi_type
"""

COMPACT_HISTORY = """
SELECT *, count(*) OVER same_content AS copy_count FROM trip_history
WINDOW same_content AS (
    PARTITION BY trip_id, taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
        dropoff_location_id, passenger_count, trip_distance_miles, payment_type_id, fare_amount, tip_amount,
        tolls_amount, total_amount)
QUALIFY row_number() OVER (same_content ORDER BY loaded_at, source_month, source_url) = 1
"""

_SWAPPED_LOOKUP = """
SELECT payment_type_id, CASE payment_type_name WHEN 'Cash' THEN 'Credit card' WHEN 'Credit card' THEN 'Cash'
    ELSE payment_type_name END AS payment_type_name
FROM payment_lookup
"""

RELABEL_PAYMENT_CODES = f"""
SELECT trip_date, taxi_type, a.trip_count,
    a.card_trip_count AS card_trips_before, b.card_trip_count AS card_trips_after,
    a.card_trip_share_pct AS card_share_before, b.card_trip_share_pct AS card_share_after,
    a.tip_rate_pct_card AS tip_rate_before, b.tip_rate_pct_card AS tip_rate_after
FROM ({DAILY_REPORT}) AS a JOIN ({report(lookup=_SWAPPED_LOOKUP)}) AS b USING (trip_date, taxi_type)
"""

_ISO_DATE = (
    r"'^\s*(\d{4}-\d\d-\d\d)([T ]\d\d(:\d\d(:\d\d(\.\d+)?)?)?(Z|[+-]\d\d:\d\d)?)?\s*$'"
)

_REQUESTS = rf"""
SELECT *, TRY_CAST(regexp_extract(start_date, {_ISO_DATE}, 1) AS DATE) AS window_start,
    TRY_CAST(regexp_extract(end_date, {_ISO_DATE}, 1) AS DATE) AS window_end,
    list_intersect(['yellow', 'green'],
        [lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) FOR name IN coalesce(taxi_types, ['yellow'])]) AS fleets
FROM run_requests
"""

PLAN_SOURCE_FILES = f"""
SELECT DISTINCT request_id, taxi_type, strftime(day, '%Y-%m') AS source_month,
    taxi_type || '_tripdata_' || source_month || '.parquet' AS file_name, window_start, window_end
FROM (
    SELECT *, unnest(generate_series(window_start, window_end, INTERVAL 1 DAY)) AS day
    FROM (SELECT *, unnest(fleets) AS taxi_type FROM ({_REQUESTS})))
"""

_REQUESTED_ROWS = f"""
SELECT request_id, delivered.* FROM ({PLAN_SOURCE_FILES}) AS planned
JOIN (SELECT * FROM ({DELIVERIES}) WHERE {VALID}) AS delivered USING (taxi_type, source_month)
WHERE pickup_datetime::DATE BETWEEN window_start AND window_end
"""

DRY_RUN_REQUESTS = f"""
SELECT request_id,
    CASE WHEN window_start IS NULL OR window_end IS NULL THEN 'bad_date'
        WHEN window_end < window_start THEN 'end_before_start' WHEN len(fleets) = 0 THEN 'no_fleet'
        WHEN loaded IS NULL THEN 'nothing_loaded' ELSE 'ok' END AS status,
    coalesce(planned, 0) AS files_planned, coalesce(used, 0) AS files_used, coalesce(loaded, 0) AS row_count
FROM ({_REQUESTS})
LEFT JOIN (SELECT request_id, count(*) AS planned FROM ({PLAN_SOURCE_FILES}) GROUP BY ALL) USING (request_id)
LEFT JOIN (
    SELECT request_id, count(DISTINCT (taxi_type, source_month)) AS used, count(*) AS loaded
    FROM ({_REQUESTED_ROWS}) GROUP BY ALL) USING (request_id)
"""

REPLAY_RUN_REQUESTS = f"""
WITH requested AS MATERIALIZED ({_REQUESTED_ROWS}),
    succeeded AS (FROM run_requests SEMI JOIN requested USING (request_id)),
    kept AS (
        FROM succeeded AS one WHERE NOT EXISTS (
            FROM succeeded AS other WHERE other.full_refresh
                AND (other.requested_at, other.request_id) > (one.requested_at, one.request_id))),
    restored AS MATERIALIZED (FROM requested SEMI JOIN kept USING (request_id))
SELECT * FROM (
    SELECT taxi_type, source_month, count(*) AS row_count, count(DISTINCT request_id) AS request_count
    FROM restored GROUP BY ALL)
JOIN (
    SELECT taxi_type, source_month, count(DISTINCT trip_id) AS distinct_trip_ids
    FROM ({ingested("FROM restored")}) GROUP BY ALL) USING (taxi_type, source_month)
"""

_REPAIRED = f"""
SELECT * REPLACE (
    if(coalesce(passenger_count, 0) = 0, 1, passenger_count) AS passenger_count,
    coalesce(tip_amount, 0) AS tip_amount, coalesce(tolls_amount, 0) AS tolls_amount)
FROM ({DELIVERIES})
"""


def _count_rows_per_day(subquery: str, alias: str) -> str:
    return f"SELECT pickup_datetime::DATE AS trip_date, taxi_type, count(*) AS {alias} FROM ({subquery}) GROUP BY ALL"


REPLAY_QUARANTINED_ROWS = f"""
SELECT trip_date, taxi_type,
    CASE WHEN a.trip_count IS NULL THEN 'insert' WHEN b.trip_count IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    rows_after - coalesce(rows_before, 0) AS replayed_rows,
    coalesce(a.trip_count, 0) AS trips_before, coalesce(b.trip_count, 0) AS trips_after,
    coalesce(a.total_revenue_amount, 0) AS revenue_before, coalesce(b.total_revenue_amount, 0) AS revenue_after
FROM ({report(ingested(select_loadable_rows()))}) AS a
FULL JOIN ({report(ingested(select_loadable_rows(rows=_REPAIRED)))}) AS b USING (trip_date, taxi_type)
LEFT JOIN ({_count_rows_per_day(select_loadable_rows(), "rows_before")}) USING (trip_date, taxi_type)
LEFT JOIN ({_count_rows_per_day(select_loadable_rows(rows=_REPAIRED), "rows_after")}) USING (trip_date, taxi_type)
WHERE a IS DISTINCT FROM b
"""

_LATEST_LOADS = """
FROM trip_history
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY lower(trim(taxi_type, ' ')), source_month, pickup_datetime[:10])
"""

REPORT_LATEST_EDITIONS = f"""
SELECT latest.*, latest.trip_count - coalesce(whole.trip_count, 0) AS trip_change,
    {core.rounded("latest.total_revenue_amount - coalesce(whole.total_revenue_amount, 0)")} AS revenue_change
FROM ({report(_LATEST_LOADS)}) AS latest LEFT JOIN ({DAILY_REPORT}) AS whole USING (trip_date, taxi_type)
"""

_WITHOUT_OCTOBER = "FROM trip_history WHERE loaded_at NOT LIKE '2024-10-%'"

ROLL_BACK_LOADS = f"""
SELECT pickup_datetime::DATE AS trip_date, taxi_type, {core.count_if("is_now IS NULL")} AS trips_removed,
    {core.count_if("was IS NULL")} AS trips_restored,
    {core.count_if("was AND is_now AND earlier IS DISTINCT FROM later")} AS trips_changed, count(is_now) AS trip_count,
    {core.exact_sum("total_cents / 100", "is_now")} AS total_revenue_amount
FROM (SELECT {TRIP_KEY}, true AS was, ({_TRIP_VALUES}) AS earlier FROM ({select_labelled_trips()}))
FULL JOIN (SELECT {TRIP_KEY}, true AS is_now, ({_TRIP_VALUES}) AS later FROM ({select_labelled_trips(_WITHOUT_OCTOBER)}))
    USING ({TRIP_KEY})
GROUP BY ALL
"""
