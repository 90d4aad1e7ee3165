"""Additive effects of categorical factors, such as pickup hour or location."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.session import materialize

# Maps each factor name to the columns whose combined values define its levels.
Factors = Mapping[str, Sequence[Column | str]]

OVERALL = "overall"


def explode_factor_levels(
    df: DataFrame, factors: Factors, *value_columns: str
) -> DataFrame:
    """Expand each row into one (``factor``, ``level``) row per factor, plus one for ``OVERALL``."""
    stack_args = [F.lit(OVERALL), F.lit(0).cast("bigint")]
    for name, columns in factors.items():
        stack_args += [F.lit(name), F.xxhash64(*columns)]
    return df.select(
        F.stack(F.lit(len(factors) + 1), *stack_args).alias("factor", "level"),
        *value_columns,
    )


def aggregate_by_level(df: DataFrame, factors: Factors, **values: Column) -> DataFrame:
    """Compute the row count ``n`` and the sum of each value per factor level, in a single pass."""
    stacked = explode_factor_levels(df.withColumns(values), factors, *values)
    agg_exprs = [F.count("*").alias("n"), *(F.sum(name).alias(name) for name in values)]
    return materialize(stacked.groupBy("factor", "level").agg(*agg_exprs), "levels")


def overall(level_stats: DataFrame) -> dict | None:
    """Return the aggregate over all training rows, or None if there were none."""
    rows = level_stats.filter(F.col("factor") == OVERALL).collect()
    return rows[0].asDict() if rows else None


def join_factor_level(
    df: DataFrame, level_stats: DataFrame, name: str, columns: Sequence[Column | str]
) -> DataFrame:
    """Left-join one factor's ``level_stats`` on each row's level. Unseen levels get nulls."""
    factor_stats = level_stats.filter(F.col("factor") == name).drop("factor")
    return (
        df.withColumn("level", F.xxhash64(*columns))
        .join(factor_stats, "level", "left")
        .drop("level")
    )


def add_effects(df: DataFrame, factors: Factors, effects: DataFrame) -> DataFrame:
    """Add ``effects``, the sum of ``effect`` over the row's factor levels. Unseen levels contribute 0."""
    df = df.withColumn("effects", F.lit(0.0))
    for name, columns in factors.items():
        df = join_factor_level(df, effects, name, columns)
        df = df.withColumn(
            "effects", F.col("effects") + F.coalesce("effect", F.lit(0.0))
        ).drop("effect")
    return df
