"""Least-squares estimation of each fleet's monthly tariff from its trips."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.numbers import cents
from meterbook.functions.times import month_start, format_month

# The variables are distance (d) in hundredths of a mile, minutes (m) and fare (f) in cents.
_CROSS_PRODUCTS = ("dd", "dm", "mm", "df", "mf", "ff")

_TARIFF_SCHEMA = (
    "taxi_type string, trip_month string, trip_count bigint, "
    "base_fare double, per_mile double, per_minute double, rmse double"
)


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit the base fare, price per mile and price per minute for each fleet and month.

    Spark aggregates each group to one row of exact sums, and the normal equations are solved with
    rational arithmetic. Collinear groups, which have no unique solution and produce no row, are
    therefore detected without a numerical tolerance.
    """

    def solve_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in (row for batch in batches for row in batch.to_pylist()):
            n, total = group["trip_count"], {
                name: int(value) for name, value in group.pop("sums").items()
            }
            dd, dm, mm, df, mf, ff = (
                total[a + b] - Fraction(total[a] * total[b], n)
                for a, b in _CROSS_PRODUCTS
            )
            if determinant := dd * mm - dm * dm:
                coef_d = (df * mm - mf * dm) / determinant
                coef_m = (mf * dd - df * dm) / determinant
                tariff = {
                    "base_fare": float(
                        (total["f"] - coef_d * total["d"] - coef_m * total["m"])
                        / n
                        / 100
                    ),
                    "per_mile": float(coef_d),
                    "per_minute": float(coef_m / 100),
                    "rmse": math.sqrt((ff - coef_d * df - coef_m * mf) / n) / 100,
                }
                yield pa.RecordBatch.from_pylist([group | tariff])

    variables = {
        "d": cents("trip_distance_miles"),
        "m": F.col("trip_duration_minutes"),
        "f": cents("fare_amount"),
    }
    decimal_terms = {
        name: value.cast("decimal(19, 0)") for name, value in variables.items()
    }
    decimal_terms |= {
        a + b: decimal_terms[a] * decimal_terms[b] for a, b in _CROSS_PRODUCTS
    }
    sums = F.struct(
        *(F.sum(value).alias(name) for name, value in decimal_terms.items())
    )
    return (
        trips.groupBy("taxi_type", month_start("trip_date").alias("trip_month"))
        .agg(F.count("*").alias("trip_count"), sums.alias("sums"))
        .withColumn("trip_month", format_month("trip_month"))
        .mapInArrow(solve_normal_equations, _TARIFF_SCHEMA)
    )
