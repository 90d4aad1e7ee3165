"""Travel times between locations, computed as all-pairs shortest paths over observed routes.

Trips are first aggregated to a median duration per edge, then paths are extended with one join per hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.operators.clean import ROUTE_KEY, filter_known_routes
from meterbook.operators.percentiles import exact_percentiles
from meterbook.session import materialize

_LOCATION_PAIR_KEY = ["from_location_id", "to_location_id"]


def build_travel_time_edges(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the median minutes for each route between distinct locations with at least ``min_trips`` trips."""
    non_loop_trips = filter_known_routes(trips).filter(
        F.col("pickup_location_id") != F.col("dropoff_location_id")
    )
    medians = exact_percentiles(
        non_loop_trips, ROUTE_KEY, "trip_duration_minutes", [50]
    )
    return (
        medians.filter(F.col("n") >= min_trips)
        .drop("n")
        .toDF(*_LOCATION_PAIR_KEY, "direct_minutes")
    )


def _find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Find shortest paths one hop at a time, extending only the paths improved in the previous iteration."""
    path_cost = F.struct("best_minutes", "leg_count")
    next_edges = edges.toDF("to_location_id", "next_location_id", "next_minutes")
    best_paths = frontier = edges.toDF(*_LOCATION_PAIR_KEY, "best_minutes").withColumn(
        "leg_count", F.lit(1)
    )
    hop_count = 1
    while not frontier.isEmpty():
        hop_count += 1
        candidates = (
            frontier.join(next_edges, "to_location_id")
            .filter(F.col("next_location_id") != F.col("from_location_id"))
            .select(
                "from_location_id",
                "next_location_id",
                F.expr("best_minutes + next_minutes"),
                F.lit(hop_count),
            )
        )
        min_costs = (
            best_paths.union(candidates)
            .groupBy(*_LOCATION_PAIR_KEY)
            .agg(F.min(path_cost).alias("chain"))
        )
        best_paths = materialize(
            min_costs.select(*_LOCATION_PAIR_KEY, "chain.*"), "chains"
        )
        frontier = best_paths.filter(F.col("leg_count") == hop_count)
    return best_paths


def compute_travel_times(edges: DataFrame) -> DataFrame:
    """Compute the shortest travel time for each pair of connected locations, breaking ties by fewest hops."""
    edges = materialize(edges, "legs")
    return _find_shortest_paths(edges).join(edges, _LOCATION_PAIR_KEY, "left")
