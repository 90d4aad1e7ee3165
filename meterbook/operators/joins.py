"""Skew-tolerant joins between rows and their per-key aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterbook.session import materialize


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping key without sending a hot key's rows to one task.

    A direct join would reuse the aggregate's partitioning, so Spark could neither measure its size
    nor split skewed partitions. Once materialized, the aggregate is broadcast if it is small, and
    otherwise goes through a shuffle join where adaptive query execution splits skewed partitions.
    """
    return df.join(materialize(summary, "summary"), on, how)
