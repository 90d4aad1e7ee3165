"""PageRank on each fleet's trip graph, giving the stationary distribution of cabs over locations.

Trips are first aggregated to a count per route. Power iteration then runs as a series of joins, with
one shuffle per iteration, until an error bound that is independent of graph size is met.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.operators.clean import ROUTE_KEY, filter_known_routes
from meterbook.session import materialize

_NODE_KEY = ["taxi_type", "location_id"]
_STEPS_PER_JOB = 6

# Route teleportation through a virtual node to avoid a graph-wide sum in every iteration.
# Its id does not collide with any known location.
_TELEPORT_NODE = 0


def _aggregate_location_counts(routes: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(F.lit(2), "origin", "trips", zero, "destination", zero, "trips")
    return (
        routes.select(
            "taxi_type", endpoints.alias("location_id", "departures", "arrivals")
        )
        .groupBy(*_NODE_KEY)
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )


def _build_transitions(
    routes: DataFrame, locations: DataFrame, damping: float
) -> DataFrame:
    """Compute transition probabilities for routes and for edges to and from the teleport node."""
    node_counts = locations.groupBy("taxi_type").count()
    teleport = F.lit(_TELEPORT_NODE)
    teleport_prob = F.when(F.col("departures") > 0, 1 - damping).otherwise(1.0)
    route_edges = routes.withColumnRenamed("origin", "location_id").join(
        locations, _NODE_KEY
    )
    return (
        route_edges.select(
            *_NODE_KEY,
            "destination",
            (damping * F.col("trips") / F.col("departures")).alias("chance"),
        )
        .union(locations.select(*_NODE_KEY, teleport, teleport_prob))
        .union(
            locations.join(node_counts, "taxi_type").select(
                "taxi_type", teleport, "location_id", damping / F.col("count")
            )
        )
        .union(node_counts.select("taxi_type", teleport, teleport, F.lit(1 - damping)))
    )


def _run_power_iteration(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Advance two consecutive rank vectors, ``share`` and ``following``, by one iteration."""
    rank_sums = (
        F.sum(F.col(name) * F.col("chance")).alias(name)
        for name in ("share", "following")
    )
    return (
        ranks.join(transitions, _NODE_KEY)
        .groupBy("taxi_type", F.col("destination").alias("location_id"))
        .agg(*rank_sums)
    )


def _has_converged(ranks: DataFrame, damping: float, tolerance: float) -> bool:
    """Check whether every rank is within the relative ``tolerance``.

    The ranks are exact for a graph in which each location's teleport inflow is perturbed by the next
    iteration's delta. Ranks increase with every inflow, so their error is bounded by that of the inflows.
    """
    is_teleport = F.col("location_id") == _TELEPORT_NODE
    inflow = (
        damping * F.max(F.when(is_teleport, F.col("share"))) / F.count_if(~is_teleport)
    )
    max_delta = F.max(F.when(~is_teleport, F.abs(F.col("following") - F.col("share"))))
    convergence = ranks.groupBy("taxi_type").agg(
        ((2 + tolerance) * max_delta <= tolerance * inflow).alias("settled")
    )
    return all(row.settled for row in convergence.collect())


def compute_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-5
) -> DataFrame:
    """Compute each location's PageRank per fleet to within a relative ``tolerance``.

    With probability ``damping``, a cab follows a random outgoing trip. Otherwise, and always at
    dangling nodes (no outgoing trips), it teleports to a random location in its fleet's graph.
    """
    counts = filter_known_routes(trips).groupBy("taxi_type", *ROUTE_KEY).count()
    routes = materialize(
        counts.toDF("taxi_type", "origin", "destination", "trips"), "routes"
    )
    locations = materialize(_aggregate_location_counts(routes), "locations")
    transitions = (
        materialize(_build_transitions(routes, locations, damping), "moves")
        .repartition(*_NODE_KEY)
        .cache()
    )
    try:
        initial_rank = (F.col("destination") == _TELEPORT_NODE).cast("double")
        teleport_edges = transitions.filter(F.col("location_id") == _TELEPORT_NODE)
        ranks = teleport_edges.select(
            "taxi_type", "destination", initial_rank, "chance"
        )
        ranks = ranks.toDF(*_NODE_KEY, "share", "following")
        # After this many iterations, the effect of the initial distribution is below double precision.
        for _ in range(
            0, math.ceil(math.log(sys.float_info.epsilon**2, damping)), _STEPS_PER_JOB
        ):
            for _ in range(_STEPS_PER_JOB):
                ranks = _run_power_iteration(ranks, transitions)
            ranks = materialize(ranks, "shares")
            if _has_converged(ranks, damping, tolerance):
                break
    finally:
        transitions.unpersist()
    rank_totals = (
        ranks.filter(F.col("location_id") != _TELEPORT_NODE)
        .groupBy("taxi_type")
        .agg(F.sum("share").alias("all"))
    )
    scores = ranks.join(rank_totals, "taxi_type").select(
        *_NODE_KEY, (F.col("share") / F.col("all")).alias("score")
    )
    return scores.join(locations, _NODE_KEY)
