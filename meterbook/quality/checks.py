"""Define data quality checks and evaluate a whole suite in one query.

All row-level checks share one aggregation over a single scan. Only uniqueness checks need a shuffle,
which carries just the key and a count. Failed checks are returned as results rather than raised.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

WHOLE_TABLE = "*"

# Violation predicate for each type of column check; ``bound`` is the check's threshold or accepted values.
_VIOLATION_PREDICATES: dict[str, Callable[[Column, Any], Column]] = {
    "not_null": lambda value, bound: value.isNull(),
    "accepted_values": lambda value, bound: ~value.isin(*bound),
    "non_negative": lambda value, bound: value < 0,
    "positive": lambda value, bound: value <= 0,
    "max": lambda value, bound: value > bound,
}
_UNIQUE = "unique"
_CHECKS_REQUIRING_BOUND = ("accepted_values", "max")


@dataclass(frozen=True)
class Check:
    """A metric computed on a table, and its expected value.

    ``observe`` builds an aggregate expression for the given table schema. With a ``key``, it runs over
    the table's distinct keys, each with its row count in ``copies``, instead of the individual rows.
    """

    name: str
    observe: Callable[[StructType], Column]
    column: str = WHOLE_TABLE
    key: tuple[str, ...] = ()
    expected: int = 0


def _quoted_column(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def _exclude_nan(condition: Column, field: StructField) -> Column:
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return condition & ~F.isnan(_quoted_column(field.name))
    return condition


def column_check(column: str, name: str, bound: Any = None) -> Check:
    """Build a check that counts violations in a column. Nulls violate only ``not_null``; NaNs are ignored.

    ``name`` is one of not_null, unique, non_negative, positive, accepted_values (listed in ``bound``)
    and max (``bound`` is the inclusive maximum). For unique, each occurrence after the first is a violation.
    """
    if name != _UNIQUE and name not in _VIOLATION_PREDICATES:
        raise ValueError(
            f"Unknown check {name!r}; choose from {[*_VIOLATION_PREDICATES, _UNIQUE]}."
        )
    if (bound is None) == (name in _CHECKS_REQUIRING_BOUND):
        raise ValueError(
            f"The check {name!r} takes {'a' if bound is None else 'no'} value."
        )

    def count_violations(layout: StructType) -> Column:
        return F.count_if(
            _exclude_nan(
                _VIOLATION_PREDICATES[name](_quoted_column(column), bound),
                layout[column],
            )
        )

    def count_duplicates(layout: StructType) -> Column:
        has_value = _exclude_nan(_quoted_column(column).isNotNull(), layout[column])
        return F.sum(F.when(has_value, F.col("copies") - 1))

    if name == _UNIQUE:
        return Check(name, count_duplicates, column, key=(column,))
    return Check(name, count_violations, column)


def column_checks(
    specs_by_column: Mapping[str, Sequence[str | tuple[str, Any]]],
) -> list[Check]:
    """Build checks from a mapping such as ``{"passenger_count": ["positive", ("max", 6)]}``."""
    return [
        (
            column_check(column, spec)
            if isinstance(spec, str)
            else column_check(column, *spec)
        )
        for column, specs in specs_by_column.items()
        for spec in specs
    ]


def no_rows_where(name: str, condition: str) -> Check:
    """Build a check that counts the rows matching a SQL condition."""
    return Check(name, lambda layout: F.count_if(F.expr(condition)))


def unique_key(name: str, *key_columns: str) -> Check:
    """Build a check that counts the composite key values that occur more than once."""
    return Check(name, lambda layout: F.count_if(F.col("copies") > 1), key=key_columns)


def not_empty(name: str) -> Check:
    """Build a check that evaluates to 1 if the table has rows and 0 otherwise."""
    return Check(name, lambda layout: (F.count("*") > 0).cast("bigint"), expected=1)


@lru_cache(maxsize=1024)
def _check_result_expr(check: Check, layout: StructType) -> Column:
    """Build the aggregate expression for a check's result. Cached because streams and backfills reuse it often."""
    return F.struct(
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        F.coalesce(check.observe(layout), F.lit(0)).alias("observed"),
        F.lit(check.expected).alias("expected"),
    )


def evaluate(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result per check, either for the whole table (even if empty) or for each ``by`` group."""
    layout = df.schema
    referenced_columns = {
        column for check in checks for column in (check.column, *check.key)
    }
    if missing_columns := sorted(referenced_columns - {WHOLE_TABLE, *layout.names}):
        raise ValueError(
            f"Checks name columns that the table lacks: {missing_columns}."
        )
    if not checks:
        raise ValueError("No checks were declared.")

    def build_results_array(key: tuple[str, ...]) -> Column:
        return F.array(
            *(_check_result_expr(check, layout) for check in checks if check.key == key)
        ).alias("results")

    results_df = df.groupBy(*by).agg(
        build_results_array(()), F.count("*").alias("rows_checked")
    )
    for key in sorted({check.key for check in checks if check.key}):
        key_counts = df.groupBy(*map(_quoted_column, dict.fromkeys([*by, *key]))).agg(
            F.count("*").alias("copies")
        )
        results_df = results_df.union(
            key_counts.groupBy(*by).agg(
                build_results_array(key), F.coalesce(F.sum("copies"), F.lit(0))
            )
        )
    return results_df.select(*by, "rows_checked", F.inline("results")).select(
        *by,
        "column_name",
        "check_name",
        "rows_checked",
        "observed",
        F.col("expected").cast("bigint"),
        (F.col("observed") == F.col("expected")).alias("passed"),
    )
