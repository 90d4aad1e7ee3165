"""Spark settings for the text operator tests."""

import pytest

from meterbook.session import session_settings


@pytest.fixture(scope="package", autouse=True)
def three_shuffle_partitions(spark):
    """Use enough partitions to exercise shuffles while keeping small jobs fast."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
