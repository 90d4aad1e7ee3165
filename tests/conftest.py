"""Shared fixtures: the Spark session, an empty store and the test datasets."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import SparkSession

from meterbook import Store, build_session
from meterbook.datasets import DataCatalog
from tests.awkward import write_edge_case_dataset
from tests.rows import write_dataset
from tests.support import data_dir, collect_sorted_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with DST exposes unintended conversions through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "3g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def source(tmp_path) -> str:
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    return str(source_dir)


@pytest.fixture(scope="session")
def sample(spark) -> DataCatalog:
    """A year of realistic trips."""
    return DataCatalog(spark, data_dir("sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> DataCatalog:
    """A small edge-case dataset with many ties, duplicates, boundary values and invalid numbers."""
    return DataCatalog(
        spark, write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture
def outcome(spark, tmp_path):
    """Run a built-in job on the given rows and return its sorted output, with dates and timestamps as strings."""

    def run_job(job, ingested=(), *columns: str, **tables) -> list[tuple]:
        rows = collect_sorted_rows(
            job(spark, write_dataset(tmp_path, ingested, **tables)), *columns
        )
        return [
            tuple(str(value) if isinstance(value, date) else value for value in row)
            for row in rows
        ]

    return run_job
