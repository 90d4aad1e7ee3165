"""A data dictionary for the four stored tables, with each column's description, checks and profiling statistics."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.quality.suites import CheckSuite, all_suites
from meterbook.schemas import BIGINT, BOOLEAN, INT, STRING, schema
from meterbook.session import run_concurrently, create_literal_df, scale_parallelism
from meterbook.sources.store import Store
from meterbook.sources.tables import Table

DICTIONARY_SCHEMA = schema(
    table_name=STRING,
    column_name=STRING,
    column_position=INT,
    data_type=STRING,
    is_key=BOOLEAN,
    check_names=STRING,
    description=STRING,
    row_count=BIGINT,
    null_count=BIGINT,
    distinct_count=BIGINT,
)

_COUNT_COLUMNS = ("row_count", "null_count", "distinct_count")


def _profile_same_type_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile columns of the same data type by unpivoting them into a single value column."""
    value_counts = (
        df.select(F.posexplode(F.array(*columns)).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    column_stats = value_counts.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0)).alias(
            "null_count"
        ),
        F.count("value").alias("distinct_count"),
    )
    return column_stats.select(
        F.get(F.lit(columns), "place").alias("column_name"), *_COUNT_COLUMNS
    )


def _profile_columns(df: DataFrame) -> dict[str, dict[str, int]]:
    """Return the row, null and distinct counts for each column, scanning each column once.

    A single aggregation with a distinct count per column would replicate each full-width row once per column.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)
    column_stats = reduce(
        DataFrame.union,
        (
            _profile_same_type_columns(df, columns)
            for columns in columns_by_type.values()
        ),
    ).collect()
    zero_counts = dict.fromkeys(df.columns, dict.fromkeys(_COUNT_COLUMNS, 0))
    return zero_counts | {
        name: dict(zip(_COUNT_COLUMNS, counts)) for name, *counts in column_stats
    }


def _entries(suite: CheckSuite, table: Table, df: DataFrame) -> list[dict]:
    """Build one dictionary entry per column of ``df``, using the schema metadata stored in the table's files."""
    stored_schema = table.stored_schema()
    counts = _profile_columns(df)
    return [
        {
            "table_name": suite.table_name,
            "column_name": name,
            "column_position": position,
            "data_type": stored_schema[name].dataType.simpleString(),
            "is_key": stored_schema[name].metadata["is_key"],
            "check_names": ",".join(
                sorted(check.name for check in suite.checks if check.column == name)
            ),
            "description": stored_schema[name].metadata["comment"],
            **counts[name],
        }
        for position, name in enumerate(df.columns, 1)
    ]


def publish(store: Store) -> DataFrame:
    """Write the ``data_dictionary`` table and return it. Distinct counts are exact."""
    dfs = store.frames().values()
    tables = zip(
        all_suites(), (store.lookup, store.ingested, store.clean, store.report), dfs
    )
    with scale_parallelism(store.spark, max(df.count() for df in dfs)):
        entries_per_table = run_concurrently(
            store.spark, lambda args: _entries(*args), list(tables)
        )
    dictionary = store.table("data_dictionary", DICTIONARY_SCHEMA)
    dictionary.replace(
        create_literal_df(
            store.spark,
            (entry for entries in entries_per_table for entry in entries),
            DICTIONARY_SCHEMA,
        )
    )
    return dictionary.read()
