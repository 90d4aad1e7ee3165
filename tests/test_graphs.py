"""Tests for graph jobs and near-duplicate clustering against brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import combinations, product

import numpy as np
import pytest

from meterbook.audits import near_duplicates
from meterbook.graphs import jobs
from meterbook.graphs.components import connected_components
from meterbook.graphs.flow import compute_pagerank
from meterbook.graphs.travel_times import compute_travel_times
from meterbook.operators.clean import build_unlabelled_trips
from meterbook.operators.ingest import TIMESTAMP_COLUMNS
from meterbook.schemas import BIGINT, STRING, schema
from tests.rows import at, make_df, history, ingested_row
from tests.support import collect_sorted_rows

ROUTE_SCHEMA = schema(
    taxi_type=STRING, pickup_location_id=BIGINT, dropoff_location_id=BIGINT
)
LEG_SCHEMA = schema(
    from_location_id=BIGINT, to_location_id=BIGINT, direct_minutes=BIGINT
)


def table(spark, rows, row_schema):
    return make_df(
        spark, (dict(zip(row_schema.names, row)) for row in rows), row_schema
    )


def reference_connected_components(edges) -> list[set]:
    components: list[set] = []
    for edge in map(set, edges):
        components = [c for c in components if not c & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    return components


def reference_stationary_distribution(
    routes: list[tuple[int, int]],
) -> dict[int, float]:
    ids, index_pairs = np.unique(np.array(routes), return_inverse=True)
    adjacency = np.zeros((len(ids), len(ids)))
    np.add.at(adjacency, tuple(index_pairs.T), 1)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(ids)
    return dict(zip(ids.tolist(), np.linalg.matrix_power(transition_matrix, 512)[0]))


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(path, path[1:]),
        *((2050, leaf) for leaf in range(2000, 2100)),
        (7, 7),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    expected = sorted(
        (node, min(component))
        for component in reference_connected_components(edges)
        for node in component - {min(component)}
    )
    assert (
        collect_sorted_rows(
            connected_components(table(spark, edges, schema(a=BIGINT, b=BIGINT)))
        )
        == expected
    )


@pytest.mark.parametrize("seconds", [5, 2])
def test_clusters_dense_near_duplicates_across_midnight(spark, seconds):
    rng = random.Random(seconds)
    start = at("2024-01-31 23:58:30")
    points = {
        (rng.choice((1, 2)), rng.randrange(180), 900 + rng.randrange(60))
        for _ in range(500)
    }
    rows = [
        ingested_row(
            start + timedelta(seconds=x), y - x, pickup_location_id=location_id
        )
        for location_id, x, y in points
    ]
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if a[0] == b[0] and max(abs(np.subtract(a, b))) <= seconds
    ]

    def to_timestamps(point):
        return tuple(start + timedelta(seconds=offset) for offset in point[1:])

    expected = [
        (
            point[0],
            *to_timestamps(point),
            *to_timestamps(min(component)),
            len(component),
        )
        for component in reference_connected_components(edges)
        for point in component
    ]
    clusters = near_duplicates.cluster_near_duplicates(
        build_unlabelled_trips(history(spark, *rows, *rows)), seconds
    )
    columns = (
        "pickup_location_id",
        *TIMESTAMP_COLUMNS,
        "cluster_pickup",
        "cluster_dropoff",
        "cluster_size",
    )
    assert collect_sorted_rows(clusters, *columns) == sorted(expected)


def test_pagerank_matches_stationary_distribution(spark):
    # Yellow has a dangling node, a self-loop and a node with no incoming edges; green ends in a two-node cycle.
    routes_by_fleet = {
        "yellow": [(1, 2), (1, 2), (1, 3), (2, 1), (2, 2), (4, 1)],
        "green": [(1, 9), (9, 1), (5, 9)],
    }
    trips = [
        (fleet, *route) for fleet, routes in routes_by_fleet.items() for route in routes
    ]
    trips += [("green", 0, 7), ("green", 7, 0)]
    ranked = compute_pagerank(
        table(spark, trips, ROUTE_SCHEMA), tolerance=1e-4
    ).collect()
    for fleet, routes in routes_by_fleet.items():
        rows = [row for row in ranked if row.taxi_type == fleet]
        assert {row.location_id: row.score for row in rows} == pytest.approx(
            reference_stationary_distribution(routes), rel=1e-4
        )
        origins, destinations = zip(*routes)
        assert all(row.departures == origins.count(row.location_id) for row in rows)
        assert all(row.arrivals == destinations.count(row.location_id) for row in rows)


def test_pagerank_matches_reference_on_sample_trips(sample):
    ranked = jobs.location_flow_rank(sample.spark, sample.path).collect()
    trips = collect_sorted_rows(sample.trips(), *ROUTE_SCHEMA.names)
    for fleet in ("yellow", "green"):
        expected = reference_stationary_distribution(
            [
                route
                for taxi_type, *route in trips
                if taxi_type == fleet and 0 not in route
            ]
        )
        scores = {
            row.location_id: row.score for row in ranked if row.taxi_type == fleet
        }
        assert scores == pytest.approx(expected, rel=1e-5)


def test_travel_times_use_shortest_paths_with_ties_broken_by_fewest_legs(spark):
    rng, location_ids = random.Random(3), range(1, 71)
    legs = {tuple(rng.sample(location_ids, 2)): rng.randint(1, 4) for _ in range(250)}
    min_costs = {pair: (minutes, 1) for pair, minutes in legs.items()}
    for via, start, end in product(location_ids, repeat=3):
        if start != end and (start, via) in min_costs and (via, end) in min_costs:
            cost = tuple(map(sum, zip(min_costs[start, via], min_costs[via, end])))
            min_costs[start, end] = min(cost, min_costs.get((start, end), cost))
    actual = compute_travel_times(
        table(spark, ((*pair, minutes) for pair, minutes in legs.items()), LEG_SCHEMA)
    )
    assert collect_sorted_rows(actual) == sorted(
        (*pair, *cost, legs.get(pair)) for pair, cost in min_costs.items()
    )


def test_empty_graphs_return_no_rows(spark):
    assert compute_pagerank(table(spark, [], ROUTE_SCHEMA)).collect() == []
    assert compute_travel_times(table(spark, [], LEG_SCHEMA)).collect() == []
