"""Helpers for comparing job output with reference SQL and inspecting query plans and task metrics."""

from __future__ import annotations

import inspect
import json
import os
from collections.abc import Callable
from pathlib import Path
from types import ModuleType
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "yellow_trips",
    "green_trips",
    "text_trips",
    "trip_history",
    "payment_lookup",
    "run_requests",
)


def data_dir(scale: str) -> str:
    """Return the path of the dataset for ``scale`` under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, excluding imported ones."""
    members = inspect.getmembers(module, inspect.isfunction)
    return {
        name: f
        for name, f in members
        if f.__module__ == module.__name__ and not name.startswith("_")
    }


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet')"
            )
        return pa.table(conn.sql(query))


def _normalize_for_comparison(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas(integer_object_nulls=True)


def assert_matches_sql(
    df: DataFrame, query: str, folder: str, allow_empty: bool = False
) -> None:
    """Assert that schema and rows match the query, ignoring row order and floating-point error far below a cent."""
    actual = df.toArrow()
    expected = run_sql(query, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], expected.schema
    assert allow_empty or expected.num_rows, "the statement gave no rows to compare"
    actual_rows = _normalize_for_comparison(actual)
    expected_rows = _normalize_for_comparison(expected)
    for field in actual.schema:
        tolerance = (
            {"rtol": 1e-11, "atol": 1e-11}
            if pa.types.is_floating(field.type)
            else {"check_exact": True}
        )
        pd.testing.assert_series_equal(
            actual_rows[field.name], expected_rows[field.name], **tolerance
        )
        assert (
            actual[field.name].null_count == expected[field.name].null_count
        ), field.name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class Task(NamedTuple):
    """Spark task metrics: input, shuffle-read and output record counts, and peak execution memory in bytes."""

    read: int
    received: int
    written: int
    memory: int


def capture_tasks(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[Task]:
    """Run ``action`` and return its task metrics, parsed from an event log written to ``log_dir``."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [
        Task(
            metrics["Input Metrics"]["Records Read"],
            metrics["Shuffle Read Metrics"]["Total Records Read"],
            metrics["Output Metrics"]["Records Written"],
            metrics["Peak Execution Memory"],
        )
        for event in events
        if (metrics := event.get("Task Metrics"))
    ]


def assert_copy_tasks_do_not_sort(tasks: list[Task]) -> None:
    """Assert that file-to-file copy tasks ran and that each peaked below the 4 MB minimum that a sort allocates."""
    assert (
        max(
            task.memory
            for task in tasks
            if task.read and task.written and not task.received
        )
        < 4 * 2**20
    )
