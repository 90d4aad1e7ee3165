"""DuckDB reference query for the travel-time job."""

from __future__ import annotations

from meterbook.operators.sql import KNOWN_ROUTE, TRIPS

LOCATION_TRAVEL_TIMES = f"""
WITH RECURSIVE legs AS MATERIALIZED (
        SELECT pickup_location_id AS origin, dropoff_location_id AS destination,
            list(trip_duration_minutes ORDER BY trip_duration_minutes)[(count(*) + 1) // 2] AS direct_minutes
        FROM ({TRIPS}) WHERE {KNOWN_ROUTE} AND origin <> destination GROUP BY ALL HAVING count(*) >= 3),
    chains (origin, destination, cost) USING KEY (origin, destination) AS (
        SELECT origin, destination, [direct_minutes, 1] FROM legs
        UNION ALL
        SELECT longer.* FROM (
            SELECT chains.origin, legs.destination, min([cost[1] + direct_minutes, cost[2] + 1]) AS cost
            FROM chains JOIN legs ON legs.origin = chains.destination
            WHERE chains.origin <> legs.destination GROUP BY ALL) AS longer
        LEFT JOIN recurring.chains AS known USING (origin, destination)
        WHERE known.cost IS NULL OR longer.cost < known.cost)
SELECT origin AS from_location_id, destination AS to_location_id, cost[1] AS best_minutes,
    cost[2]::INT AS leg_count, direct_minutes
FROM chains LEFT JOIN legs USING (origin, destination)
"""
