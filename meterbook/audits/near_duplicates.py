"""Detect near-duplicate trips: records resent with slightly shifted timestamps that exact deduplication misses.

Two clean trips match if they have the same fleet, route and total, and both their pickup times (x)
and dropoff times (y) are within a few seconds. Pairwise comparison on a busy route would be
quadratic, so clustering runs in three steps that each do bounded work per trip:

1. Partition trips by blocking key and hour, sort by time, and group consecutive matches into a **session**.
   This resolves nearly all clusters and collapses a long chain to one node per hour.
2. Bucket the (x, y) plane into grid cells small enough that all trips in a cell match. Clean trips have
   distinct keys, so each cell holds few trips, and comparing adjacent cells finds all remaining matches.
3. Compute the connected components of the session graph to get the clusters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.times import (
    SECONDS_PER_HOUR,
    clock_seconds,
    from_clock_seconds,
)
from meterbook.graphs.components import connected_components
from meterbook.operators.clean import ROUTE_KEY, TRIP_KEY
from meterbook.operators.joins import join_summary
from meterbook.session import materialize

_BLOCKING_KEY = ("total_cents", *ROUTE_KEY, "taxi_type")

# The cell itself and four of its eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def _is_within_tolerance(left: Column, right: Column, seconds: int) -> Column:
    return (
        F.greatest(F.abs(left["x"] - right["x"]), F.abs(left["y"] - right["y"]))
        <= seconds
    )


def _sessionize_trips(trips: DataFrame, seconds: int) -> DataFrame:
    """Return candidate trips with a session id (``streak``) derived from the session's first trip.

    Most trips have no nearby pickup with the same blocking key and are filtered out. Trips near an
    hour boundary are always kept because they may match a trip in the adjacent hour.
    """
    x, point = F.col("x"), F.struct("x", "y")
    window = Window.partitionBy("hour", *_BLOCKING_KEY).orderBy("x", "y")
    has_neighbour = (x - F.lag(x).over(window) <= seconds) | (
        F.lead(x).over(window) - x <= seconds
    )
    near_hour_boundary = F.pmod(x + seconds, SECONDS_PER_HOUR) < 2 * seconds
    session_start = F.when(F.col("continues"), None).otherwise(
        F.struct("x", "y", *_BLOCKING_KEY)
    )
    return (
        trips.select(*TRIP_KEY)
        .withColumns(
            {
                "x": clock_seconds("pickup_datetime"),
                "y": clock_seconds("dropoff_datetime"),
            }
        )
        .withColumn("hour", F.floor(x / SECONDS_PER_HOUR))
        .withColumn("keep", near_hour_boundary | has_neighbour)
        .withColumn(
            "continues", _is_within_tolerance(point, F.lag(point).over(window), seconds)
        )
        .filter("keep")
        .select(*TRIP_KEY, "x", "y", F.max(session_start).over(window).alias("streak"))
    )


def _find_session_edges(points: DataFrame, seconds: int) -> DataFrame:
    """Return edges between matching sessions. All trips in a cell match, so its minimum session id represents them."""
    coords = {
        "column": F.floor(F.col("x") / (seconds + 1)),
        "row": F.floor(F.col("y") / (seconds + 1)),
    }
    cell_key = [*coords, *_BLOCKING_KEY]
    cells = (
        points.withColumns(coords)
        .groupBy(*cell_key)
        .agg(F.collect_set(F.struct("streak", "x", "y")).alias("trips"))
    )
    neighbours = [
        F.struct((F.col("column") + i).alias("column"), (F.col("row") + j).alias("row"))
        for i, j in _NEIGHBOUR_OFFSETS
    ]
    shifted_cells = cells.select(
        F.inline(F.array(*neighbours)), *_BLOCKING_KEY, F.col("trips").alias("visitors")
    )
    has_match = F.exists(
        "trips",
        lambda left: F.exists(
            "visitors", lambda right: _is_within_tolerance(left, right, seconds)
        ),
    )
    return (
        shifted_cells.join(cells, cell_key)
        .filter(has_match)
        .select(
            F.array_min("visitors.streak").alias("one"),
            F.explode(F.array_distinct("trips.streak")).alias("other"),
        )
    )


def cluster_near_duplicates(trips: DataFrame, seconds: int = 5) -> DataFrame:
    """Cluster near-duplicate trips transitively and return each with its cluster's size and first trip's timestamps."""
    points = materialize(_sessionize_trips(trips, seconds), "streaks")
    roots = connected_components(
        _find_session_edges(points, seconds)
    ).withColumnRenamed("node", "streak")
    members = points.join(roots, "streak", "left").select(
        *TRIP_KEY, F.coalesce("root", "streak").alias("cluster")
    )
    sizes = (
        members.groupBy("cluster")
        .agg(F.count("*").alias("cluster_size"))
        .filter(F.col("cluster_size") > 1)
    )
    return join_summary(members, sizes, "cluster").select(
        *TRIP_KEY,
        from_clock_seconds(F.col("cluster.x")).alias("cluster_pickup"),
        from_clock_seconds(F.col("cluster.y")).alias("cluster_dropoff"),
        "cluster_size",
    )
