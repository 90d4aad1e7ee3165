"""A predicate pushdown barrier that avoids re-evaluating expensive columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_pushdown_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Return the same rows, with ``cols`` evaluated once per row regardless of downstream filters.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which would
    reparse the same string for every comparison. It cannot push a filter on a generator's output, and
    this generator emits exactly one row per input row. Filters on other columns still reach the scan.
    """
    other_cols = [name for name in df.columns if name not in cols]
    return df.select(*other_cols, F.stack(F.lit(1), *cols).alias(*cols)).select(
        *df.columns
    )
