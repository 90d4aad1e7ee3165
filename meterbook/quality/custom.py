"""User-defined data quality checks, written as scalar SQL queries."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, NullType, NumericType

from meterbook.schemas import BIGINT, BOOLEAN, STRING, schema
from meterbook.session import run_concurrently, create_literal_df

RESULTS_SCHEMA = schema(
    check_name=STRING, observed=BIGINT, expected=BIGINT, passed=BOOLEAN
)


@dataclass(frozen=True)
class QueryCheck:
    """A query that returns a single integer or boolean, and its expected value."""

    name: str
    query: str
    expected: int


def _bind_query(
    spark: SparkSession, check: QueryCheck, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Bind the check to ``tables`` as a subquery, which rules out SQL commands and needs no session views."""
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{table_{i}}})" for i, name in enumerate(tables)
    )
    query = check.query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    bindings = {f"table_{i}": table for i, table in enumerate(tables.values())}
    try:
        return spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **bindings)
    except ParseException as error:
        raise ValueError(f"The check {check.name!r} is not a query.") from error


def _collect_scalar(check: QueryCheck, query_df: DataFrame) -> int | None:
    rows = query_df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"The check {check.name!r} must give exactly one row.")
    value = rows[0][0]
    if value is not None and not (math.isfinite(value) and value == int(value)):
        raise ValueError(
            f"The check {check.name!r} gave {value}, which is not a whole number."
        )
    return None if value is None else int(value)


def collect_query_values(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[QueryCheck]
) -> list[int | None]:
    """Return the value of each check's query, converting True to 1. Queries reference ``tables`` by name.

    Raises ``ValueError`` if a query does not return exactly one value.
    """
    bound_queries = [(check, _bind_query(spark, check, tables)) for check in checks]
    for check, query_df in bound_queries:
        data_types = [field.dataType for field in query_df.schema]
        if len(data_types) != 1 or not isinstance(
            data_types[0], (NumericType, BooleanType, NullType)
        ):
            raise ValueError(
                f"The check {check.name!r} must give exactly one number or truth value."
            )
    return run_concurrently(spark, lambda pair: _collect_scalar(*pair), bound_queries)


def evaluate_queries(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[QueryCheck]
) -> DataFrame:
    """Return one result per check, using :func:`collect_query_values`. A null value fails its check."""
    results = (
        dict(
            zip(
                RESULTS_SCHEMA.names,
                (check.name, value, int(check.expected), value == check.expected),
            )
        )
        for check, value in zip(checks, collect_query_values(spark, tables, checks))
    )
    return create_literal_df(spark, results, RESULTS_SCHEMA)
