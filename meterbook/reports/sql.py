"""DuckDB reference SQL for the report jobs."""

from __future__ import annotations

from meterbook.operators.sql import (
    AVERAGE_MINUTES,
    AVERAGE_SPEED,
    METRICS,
    INGESTED_DELIVERIES,
    KNOWN_ROUTE,
    LABELLED_TRIPS,
    REVENUE,
    TRIP_MONTH,
    TRIPS,
    exact_sum,
    count_if,
    trips,
)

PERIOD_ROLLUP_REPORT = f"""
SELECT coalesce(in_month, in_quarter, in_year, 'all') AS report_period, coalesce(fleet, 'all') AS taxi_type, {METRICS}
FROM (
    SELECT * RENAME (taxi_type AS fleet), strftime(trip_date, '%Y') AS in_year,
        in_year || '-Q' || quarter(trip_date) AS in_quarter, strftime(trip_date, '%Y-%m') AS in_month
    FROM ({LABELLED_TRIPS}))
GROUP BY ROLLUP (in_year, in_quarter, in_month), ROLLUP (fleet) HAVING count(*) > 0
"""

HOUR_OF_WEEK_REPORT = f"""
SELECT taxi_type, isodow(pickup_datetime)::INT AS iso_weekday, hour(pickup_datetime)::INT AS pickup_hour, {METRICS}
FROM ({LABELLED_TRIPS}) GROUP BY ALL
"""

ROLLING_WEEK_REPORT = f"""
WITH days AS MATERIALIZED (SELECT trip_date, taxi_type, count(*) AS trips, {REVENUE} FROM ({TRIPS}) GROUP BY ALL)
SELECT trip_date, taxi_type, (sum(trips) FILTER (age < 7))::BIGINT AS trips_7d,
    {exact_sum("revenue", "age < 7")} AS revenue_7d,
    coalesce(sum(trips) FILTER (age BETWEEN 7 AND 13), 0)::BIGINT AS trips_previous_7d,
    100 * (trips_7d - trips_previous_7d) / nullif(trips_previous_7d, 0) AS growth_pct,
    {exact_sum("revenue", "age < day(trip_date)")} AS revenue_month_to_date
FROM (
    SELECT this.trip_date, taxi_type, this.trip_date - prior.trip_date AS age, prior.trips,
        prior.total_revenue_amount AS revenue
    FROM days AS this JOIN days AS prior USING (taxi_type) WHERE age >= 0)
GROUP BY 1, 2
"""

YEAR_OVER_YEAR_REPORT = f"""
SELECT taxi_type, month(trip_date)::INT AS month_number,
    {count_if("year(trip_date) = 2024")} AS trips_2024, {count_if("year(trip_date) = 2025")} AS trips_2025,
    {exact_sum("total_amount", "year(trip_date) = 2024")} AS revenue_2024,
    {exact_sum("total_amount", "year(trip_date) = 2025")} AS revenue_2025,
    trips_2025 / nullif(trips_2024, 0) AS trip_ratio, revenue_2025 / nullif(revenue_2024, 0) AS revenue_ratio
FROM ({trips(f"FROM trip_history UNION ALL BY NAME {INGESTED_DELIVERIES}")})
WHERE year(trip_date) IN (2024, 2025) GROUP BY 1, 2
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH rides AS MATERIALIZED ({TRIPS}),
    events AS (
        SELECT taxi_type, pickup_datetime AS moment, 1 AS change FROM rides
        UNION ALL SELECT taxi_type, dropoff_datetime, -1 FROM rides
        UNION ALL SELECT taxi_type, dropoff_datetime::DATE::TIMESTAMP, 0 FROM rides),
    levels AS (
        SELECT taxi_type, moment, sum(sum(change)) OVER in_order AS under_way,
            date_diff('second', moment, lead(moment) OVER in_order) AS seconds
        FROM events GROUP BY taxi_type, moment WINDOW in_order AS (PARTITION BY taxi_type ORDER BY moment))
SELECT taxi_type, moment::DATE AS service_date, max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at, sum(under_way * seconds)::BIGINT AS occupied_seconds
FROM levels WHERE under_way > 0 GROUP BY ALL
"""

PICKUP_LOCATION_REPORT = f"""
SELECT *, coalesce(total_revenue_amount / nullif(sum(total_revenue_amount) OVER one_month, 0), 0) AS revenue_share,
    rank() OVER (one_month ORDER BY total_revenue_amount DESC)::INT AS revenue_rank
FROM (
    SELECT {TRIP_MONTH}, pickup_location_id, count(*) AS trip_count, {REVENUE},
        avg((taxi_type = 'green')::INT) AS green_share
    FROM ({TRIPS}) GROUP BY ALL)
WINDOW one_month AS (PARTITION BY trip_month)
"""

TOP_ROUTES = f"""
SELECT taxi_type, trip_month,
    row_number() OVER (
        PARTITION BY taxi_type, trip_month ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id
    )::INT AS route_rank,
    * EXCLUDE (taxi_type, trip_month)
FROM (
    SELECT taxi_type, {TRIP_MONTH}, pickup_location_id, dropoff_location_id, count(*) AS trip_count,
        {AVERAGE_MINUTES}, {AVERAGE_SPEED}, {REVENUE}
    FROM ({TRIPS}) WHERE {KNOWN_ROUTE} GROUP BY ALL)
QUALIFY route_rank <= 10
"""

LOCATION_NET_FLOW = f"""
SELECT *, sum(net_arrivals) OVER (PARTITION BY location_id ORDER BY hour_of_day)::BIGINT AS cumulative_net
FROM (
    SELECT location_id, hour(moment)::INT AS hour_of_day, {count_if("NOT arrives")} AS departures,
        {count_if("arrives")} AS arrivals, arrivals - departures AS net_arrivals
    FROM (
        SELECT unnest([pickup_location_id, dropoff_location_id]) AS location_id,
            unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([false, true]) AS arrives
        FROM ({TRIPS}))
    WHERE location_id <> 0 GROUP BY 1, 2)
"""

TIP_RATE_BANDS = f"""
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY taxi_type, payment_label) AS trip_share
FROM (
    SELECT taxi_type, coalesce(payment_type_name, 'unmapped') AS payment_label,
        (floor(least(tip_rate_pct, 50))::INT // 5) * 5 AS band_from, count(*) AS trip_count,
        {count_if("tip_amount = 0")} AS untipped_count, {exact_sum("tip_amount")} AS total_tip_amount
    FROM ({LABELLED_TRIPS}) GROUP BY ALL)
"""

TRIP_PERCENTILES = f"""
SELECT taxi_type, trip_month, measure_name, trip_count,
    {", ".join(f"ascending[({p} * trip_count + 99) // 100] AS p{p}" for p in (25, 50, 75, 90, 99))}
FROM (
    SELECT taxi_type, trip_month, measure_name, count(*) AS trip_count, list(x ORDER BY x) AS ascending
    FROM (
        SELECT taxi_type, {TRIP_MONTH},
            unnest(['trip_duration_minutes', 'trip_distance_miles', 'avg_speed_mph', 'total_amount']) AS measure_name,
            unnest([trip_duration_minutes, trip_distance_miles, avg_speed_mph, total_amount]) AS x
        FROM ({TRIPS}))
    GROUP BY ALL)
"""
