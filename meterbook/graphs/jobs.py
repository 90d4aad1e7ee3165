"""Built-in jobs on the location graph derived from a data directory's trip history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbook.datasets import DataCatalog
from meterbook.graphs.flow import compute_pagerank
from meterbook.graphs.travel_times import build_travel_time_edges, compute_travel_times


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score locations by PageRank on each fleet's graph of observed trips."""
    return compute_pagerank(DataCatalog(spark, data_dir).trips())


def location_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times between all connected locations, including pairs with few or no direct trips."""
    return compute_travel_times(
        build_travel_time_edges(DataCatalog(spark, data_dir).trips())
    )
