"""Exact percentiles for large groups without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    weight: Column | None = None,
) -> DataFrame:
    """Return each group's size ``n`` and its nearest-rank percentiles, in columns such as ``p50``.

    Percentile p is the value at rank ceil(p * n / 100). A distributed aggregation first counts rows
    per distinct value, and only that histogram is sorted. For discrete values such as cents or
    minutes, the work per group is therefore bounded by its value range rather than its row count.
    If given, ``weight`` is each row's integer frequency.
    """
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    frequency = F.count("*") if weight is None else F.sum(weight)
    histogram = df.groupBy(*group_cols, value_col).agg(frequency.alias("copies"))
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("copies").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "n": F.sum("copies").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    percentile_exprs = [
        F.min(
            F.when(F.col("reached") * 100 >= F.col("n") * percentile, F.col(value_col))
        ).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    return cumulative_counts.groupBy(*group_cols).agg(
        F.max("n").alias("n"), *percentile_exprs
    )
