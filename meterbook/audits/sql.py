"""DuckDB reference queries for the audit jobs."""

from __future__ import annotations

from meterbook.operators.sql import (
    DEDUP_ORDER,
    TRIP_CANDIDATES,
    DELIVERIES,
    INGESTED_DELIVERIES,
    KNOWN_ROUTE,
    LABELLED_TRIPS,
    REVENUE,
    TRIP_KEY,
    TRIP_MONTH,
    TRIPS,
    VALID,
    to_cents,
    exact_sum,
    finite,
    rounded,
    count_if,
    trips,
    select_typed_rows,
)
from meterbook.quality.sql import RAW_DELIVERIES

QUARANTINE_REJECTED_ROWS = f"""
SELECT taxi_type, source_month AS file_month,
    CASE WHEN source_month NOT LIKE '2025-%' THEN 'file_outside_window'
        WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
        WHEN year(pickup_datetime) <> 2025 THEN 'pickup_outside_window'
        WHEN dropoff_datetime <= pickup_datetime THEN 'bad_time_order'
        WHEN coalesce(vendor_id, 0) <= 0 THEN 'bad_vendor'
        WHEN coalesce(passenger_count, 0) <= 0 THEN 'bad_passengers'
        WHEN coalesce(trip_distance_miles, -1) < 0 THEN 'bad_distance'
        ELSE 'bad_amount' END AS reason,
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, total_amount
FROM ({DELIVERIES})
WHERE NOT ({VALID} AND source_month LIKE '2025-%' AND year(pickup_datetime) = 2025)
"""

MISFILED_TRIPS = f"""
SELECT taxi_type, source_month, trip_month,
    date_diff('month', strptime(trip_month, '%Y-%m'), strptime(source_month, '%Y-%m'))::INT AS months_late,
    count(*) AS row_count, {exact_sum("total")} AS total_amount, count(*) / min(file_rows) AS share_of_file
FROM (
    SELECT taxi_type, source_month, pickup_datetime[:7] AS trip_month, total_amount AS total,
        count(*) OVER (PARTITION BY taxi_type, source_month) AS file_rows
    FROM ({INGESTED_DELIVERIES}))
WHERE trip_month <> source_month GROUP BY ALL
"""

PROFILE_RAW_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT taxi_type, file_month, '{name}' AS column_name, count(*) AS row_count,
        {count_if("x IS NULL")} AS missing_count, {count_if("x = 0")} AS zero_count, {count_if("x < 0")} AS negative_count,
        count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
    FROM (SELECT *, {finite(name)} AS x FROM ({RAW_DELIVERIES})) GROUP BY ALL
    """
    for name in (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
    )
)

MATCH_REVERSALS = f"""
SELECT {TRIP_KEY}, {count_if("signed < 0")} AS reversal_count, {count_if("signed > 0")} AS charge_count,
    total_cents * least(reversal_count, charge_count) AS cancelled_cents
FROM (
    SELECT taxi_type, pickup_datetime, dropoff_datetime, coalesce(COLUMNS('_location_id$'), 0),
        {to_cents("total_amount")} AS signed, abs(signed) AS total_cents
    FROM ({DELIVERIES}) WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL)
GROUP BY {TRIP_KEY} HAVING reversal_count > 0
"""

NET_REVENUE_REPORT = f"""
SELECT trip_date, taxi_type, count(*) AS trip_count, {count_if("cancelled")} AS cancelled_trips, {REVENUE},
    {exact_sum("total_amount", "cancelled IS NULL")} AS net_revenue_amount
FROM ({trips(INGESTED_DELIVERIES)})
LEFT JOIN (
    SELECT DISTINCT taxi_type, date_trunc('second', COLUMNS('_datetime$')), COLUMNS('_location_id$'), total_cents,
        true AS cancelled
    FROM ({MATCH_REVERSALS})) USING ({TRIP_KEY})
GROUP BY ALL
"""

VENDOR_SCORECARD = f"""
SELECT taxi_type, source_month AS file_month, coalesce(vendor_id, 0) AS vendor_id, count(*) AS row_count,
    {count_if("NOT valid")} AS invalid_count, {count_if("trip_month <> source_month")} AS misfiled_count,
    {count_if("abs(unexplained) > 2")} AS mismatch_count, invalid_count / row_count AS invalid_share
FROM (
    SELECT *, {VALID} AS valid, {TRIP_MONTH}, {to_cents("total_amount")} - {to_cents("fare_amount")}
        - {to_cents("tip_amount")} - {to_cents("tolls_amount")} - {to_cents("surcharge_amount")} AS unexplained
    FROM ({DELIVERIES}))
GROUP BY 1, 2, 3
"""

VENDOR_FEED_GAPS = f"""
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM (
    SELECT vendor_id, lag(gap_end) OVER (PARTITION BY vendor_id ORDER BY gap_end) AS gap_start, gap_end
    FROM (SELECT vendor_id, pickup_datetime::TIMESTAMP AS gap_end FROM ({INGESTED_DELIVERIES})))
WHERE gap_seconds > 6 * 3600
"""

DISTANCE_DRIFT = f"""
WITH months AS (
    SELECT taxi_type, vendor_id, source_month, count(*) AS row_count,
        [{", ".join(f"avg((band = {band})::INT)" for band in range(7))}] AS shares
    FROM (
        SELECT *, len([cut FOR cut IN [1, 2, 3, 5, 10, 20] IF cut <= trip_distance_miles]) AS band
        FROM ({INGESTED_DELIVERIES}))
    GROUP BY ALL)
SELECT taxi_type, vendor_id, this.source_month, this.row_count, prior.row_count AS previous_row_count,
    list_sum([abs(pair[1] - pair[2]) FOR pair IN list_zip(this.shares, prior.shares)]) / 2 AS drift
FROM months AS this JOIN months AS prior USING (taxi_type, vendor_id)
WHERE strptime(this.source_month, '%Y-%m') = strptime(prior.source_month, '%Y-%m') + INTERVAL 1 MONTH
"""

VENDOR_DISTANCE_SCALE = f"""
SELECT taxi_type, source_month, vendor_id, count(*) AS row_count,
    quantile_disc({rounded("miles / usual")}, 0.5) AS distance_factor,
    abs(distance_factor / 1.609344 - 1) < 0.15 AS looks_metric
FROM (
    SELECT *, {rounded("trip_distance_miles")} AS miles,
        quantile_disc(miles, 0.5) OVER (PARTITION BY pickup_location_id, dropoff_location_id) AS usual
    FROM ({INGESTED_DELIVERIES}) WHERE {KNOWN_ROUTE} AND miles > 0)
GROUP BY 1, 2, 3
"""

CLEANING_FUNNEL = f"""
SELECT if(taxi_type IN ('yellow', 'green'), taxi_type, 'other') AS taxi_type, {TRIP_MONTH},
    count(*) AS input_rows, {count_if("NOT plausible")} AS implausible_rows, {count_if("place > 1")} AS duplicate_rows,
    {count_if("place = 1 AND NOT sound_duration")} AS duration_outliers,
    {count_if("place = 1 AND sound_duration AND NOT sound")} AS speed_outliers,
    {count_if("place = 1 AND sound")} AS clean_rows
FROM ({TRIP_CANDIDATES} UNION ALL BY NAME FROM ({select_typed_rows()}) WHERE NOT plausible) GROUP BY 1, 2
"""

DUPLICATE_TRIP_GROUPS = f"""
SELECT {TRIP_KEY}, count(*) AS row_count, count(DISTINCT trip_id) AS id_count,
    count(DISTINCT loaded_at) AS load_count, max(trip_id) AS winner_trip_id,
    count(DISTINCT (passenger_count, miles, payment_type_id, fare, tip)) > 1 AS conflicting
FROM ({TRIP_CANDIDATES}) GROUP BY ALL HAVING row_count > 1
"""

TRIPS_LOST_TO_OUTLIER_WINNER = f"""
SELECT {TRIP_KEY}, arg_min(trip_id, place) AS winner_trip_id,
    arg_min(trip_distance_miles, place) AS winner_distance_miles,
    arg_min(trip_id, place) FILTER (sound) AS fallback_trip_id,
    arg_min(trip_distance_miles, place) FILTER (sound) AS fallback_distance_miles
FROM ({TRIP_CANDIDATES}) GROUP BY ALL HAVING min(place) FILTER (sound) > 1
"""

TRIP_ID_COLLISIONS = f"""
SELECT {TRIP_KEY}, trip_id, count(*) OVER (PARTITION BY trip_id) AS trips_with_id
FROM ({TRIPS}) QUALIFY trips_with_id > 1
"""

UNMAPPED_PAYMENT_CODES = f"""
SELECT taxi_type, payment_type_id, count(*) AS trip_count, {REVENUE}, min(trip_date) AS first_date,
    max(trip_date) AS last_date, count(*) / min(fleet_trips) AS share_of_fleet
FROM (SELECT *, count(*) OVER (PARTITION BY taxi_type) AS fleet_trips FROM ({TRIPS}))
WHERE payment_type_id NOT IN (SELECT payment_type_id FROM payment_lookup) GROUP BY ALL
"""

AUDIT_PAYMENT_LABELS = f"""
SELECT payment_type_id, payment_type_name, count(*) AS trip_count,
    {count_if("tip_amount > 0")} / trip_count AS tipped_share,
    coalesce(payment_type_name = 'Cash' AND tipped_share > 0.5
        OR payment_type_name = 'Credit card' AND tipped_share < 0.5, false) AS suspect
FROM ({LABELLED_TRIPS}) WHERE fare_amount > 0 GROUP BY 1, 2
"""

CLEANING_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""
    SELECT '{setting}' AS setting, taxi_type, {TRIP_MONTH}, count(*) AS trip_count,
        {exact_sum("trip_distance_miles")} AS total_distance_miles, {REVENUE}
    FROM ({trips("FROM trip_history", *limits)}) GROUP BY ALL
    """
    for setting, limits in {
        "strict": (4, 40, 90, 50),
        "default": (6, 80, 180, 70),
        "loose": (9, 150, 360, 90),
    }.items()
)

LOAD_BATCH_AUDIT = f"""
SELECT loaded_at, source_url, count(*) AS row_count, min(pickup_datetime)::DATE AS first_date,
    max(pickup_datetime)::DATE AS last_date, count(DISTINCT ({TRIP_KEY})) FILTER (plausible) AS trip_keys,
    count(DISTINCT ({TRIP_KEY})) FILTER (plausible AND loaded_at = first_seen) AS new_trip_keys
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY {TRIP_KEY}, plausible) AS first_seen FROM ({select_typed_rows()}))
GROUP BY ALL
"""

RELOAD_CHANGES = f"""
WITH winners AS MATERIALIZED (
    SELECT {TRIP_KEY}, source_month, trip_date, loaded_at,
        (trip_id, passenger_count, miles, payment_type_id, fare, tip) AS content,
        min(loaded_at) OVER one_day AS first_loaded_at, max(loaded_at) OVER one_day AS last_loaded_at
    FROM ({TRIP_CANDIDATES}) WINDOW one_day AS (PARTITION BY taxi_type, source_month, trip_date)
    QUALIFY first_loaded_at < last_loaded_at
        AND row_number() OVER (PARTITION BY {TRIP_KEY}, source_month, loaded_at ORDER BY {DEDUP_ORDER}) = 1)
SELECT taxi_type, source_month, trip_date, first_loaded_at, last_loaded_at,
    {count_if("a.loaded_at IS NULL")} AS added, {count_if("b.loaded_at IS NULL")} AS withdrawn,
    {count_if("a.content <> b.content")} AS corrected, {count_if("a.content = b.content")} AS unchanged
FROM (FROM winners WHERE loaded_at = first_loaded_at) AS a
FULL JOIN (FROM winners WHERE loaded_at = last_loaded_at) AS b
    USING ({TRIP_KEY}, source_month, trip_date, first_loaded_at, last_loaded_at)
GROUP BY ALL
"""

REPORT_RESTATEMENTS = f"""
SELECT trip_date, taxi_type, first_loaded_at,
    {count_if("sound AND won_first")} AS first_trip_count, {count_if("sound AND place = 1")} AS final_trip_count,
    {exact_sum("total_amount", "sound AND won_first")} AS first_revenue,
    {exact_sum("total_amount", "sound AND place = 1")} AS final_revenue,
    {to_cents("final_revenue - first_revenue")} / 100 AS revenue_change
FROM (
    SELECT *, min(loaded_at) OVER (PARTITION BY trip_date, taxi_type) AS first_loaded_at,
        loaded_at = first_loaded_at AND place = min(place) OVER (PARTITION BY {TRIP_KEY}, loaded_at) AS won_first
    FROM ({TRIP_CANDIDATES}))
GROUP BY 1, 2, 3 HAVING first_trip_count <> final_trip_count OR first_revenue <> final_revenue
"""

LOAD_LAG_REPORT = f"""
SELECT taxi_type, lag_days, count(*) AS trip_count, max(reached) AS cumulative_share
FROM (
    SELECT taxi_type, (arrived[:10]::DATE - trip_date)::INT AS lag_days,
        cume_dist() OVER (PARTITION BY taxi_type ORDER BY lag_days) AS reached
    FROM (SELECT *, min(loaded_at) OVER (PARTITION BY {TRIP_KEY}) AS arrived FROM ({TRIP_CANDIDATES}))
    WHERE place = 1 AND sound)
GROUP BY ALL
"""

_DAILY_COUNTS = (
    f"SELECT trip_date, taxi_type, count(*) AS trip_count FROM ({TRIPS}) GROUP BY ALL"
)

MISSING_REPORT_DAYS = f"""
WITH present AS MATERIALIZED ({_DAILY_COUNTS}),
    calendar AS (
        SELECT unnest(generate_series(DATE '2024-01-01', max(trip_date), INTERVAL 1 DAY))::DATE AS day FROM present),
    missing AS (
        SELECT day, unnest(['yellow', 'green']) AS taxi_type FROM calendar
        EXCEPT SELECT trip_date, taxi_type FROM present)
SELECT taxi_type, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS day_count
FROM (SELECT *, day - row_number() OVER (PARTITION BY taxi_type ORDER BY day)::INT AS run FROM missing)
GROUP BY taxi_type, run
"""

DAILY_VOLUME_ANOMALIES = f"""
WITH days AS MATERIALIZED ({_DAILY_COUNTS})
SELECT *, trip_count / baseline_trips AS ratio, if(ratio < 1, 'low', 'high') AS direction
FROM (
    SELECT this.*, median(prior.trip_count) AS baseline_trips FROM days AS this JOIN days AS prior USING (taxi_type)
    WHERE this.trip_date - prior.trip_date IN (7, 14, 21, 28, 35, 42, 49, 56) GROUP BY ALL HAVING count(*) >= 4)
WHERE trip_count NOT BETWEEN baseline_trips / 2 AND baseline_trips * 1.5
"""

ROUTE_FARE_OUTLIERS = f"""
WITH fares AS MATERIALIZED (
        SELECT {TRIP_KEY}, {to_cents("fare_amount")} AS fare_cents FROM ({TRIPS}) WHERE {KNOWN_ROUTE}),
    routes AS (
        SELECT taxi_type, pickup_location_id, dropoff_location_id, count(*) AS route_trips,
            list(fare_cents ORDER BY fare_cents)[(count(*) + 3) // 4] AS q1,
            list(fare_cents ORDER BY fare_cents)[(3 * count(*) + 3) // 4] AS q3
        FROM fares GROUP BY ALL)
SELECT {TRIP_KEY}, fare_cents, q3 + 3 * (q3 - q1) AS limit_cents, route_trips
FROM fares NATURAL JOIN routes WHERE fare_cents > limit_cents
"""

NEAR_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE rides AS MATERIALIZED (
        SELECT {TRIP_KEY}, row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime) AS ride FROM ({TRIPS})),
    links AS MATERIALIZED (
        SELECT a.ride, b.ride AS partner
        FROM rides AS a JOIN rides AS b USING (taxi_type, pickup_location_id, dropoff_location_id, total_cents)
        WHERE a.ride <> b.ride AND abs(epoch(a.pickup_datetime - b.pickup_datetime)) <= 5
            AND abs(epoch(a.dropoff_datetime - b.dropoff_datetime)) <= 5),
    chained AS (
        FROM links
        UNION SELECT chained.ride, links.partner FROM chained JOIN links ON links.ride = chained.partner)
SELECT rides.* EXCLUDE (ride), earliest.pickup_datetime AS cluster_pickup,
    earliest.dropoff_datetime AS cluster_dropoff, cluster_size
FROM (SELECT ride, min(partner) AS root, count(*) AS cluster_size FROM chained GROUP BY ALL) AS clusters
JOIN rides ON rides.ride = clusters.ride JOIN rides AS earliest ON earliest.ride = root
"""

ADAPTIVE_SPEED_LIMITS = f"""
WITH RECURSIVE passes AS (
    SELECT taxi_type, hour(pickup_datetime)::INT AS pickup_hour, count(*) AS trip_count, list(speed) AS speeds
    FROM ({TRIP_CANDIDATES}) WHERE place = 1 AND sound_duration GROUP BY ALL
    UNION
    SELECT taxi_type, pickup_hour, trip_count, [x FOR x IN speeds IF abs(x - mean) <= reach + 1e-11]
    FROM (SELECT *, list_avg(speeds) AS mean, 3 * list_stddev_pop(speeds) AS reach FROM passes))
SELECT taxi_type, pickup_hour, trip_count, len(speeds) AS kept_count, list_avg(speeds) AS mean_speed_mph,
    mean_speed_mph + 3 * list_stddev_pop(speeds) AS limit_mph
FROM passes QUALIFY kept_count = min(kept_count) OVER (PARTITION BY taxi_type, pickup_hour)
"""
