"""Anomaly scoring of clean trips against their peer groups, to detect meter faults and fraud.

Five signals are scored, each within a peer group that should have similar values:

========  ======================================================  ==================
signal    value                                                   peer group
========  ======================================================  ==================
fare      fare vs. the fare expected from the monthly tariff      route
distance  miles                                                   route
duration  actual vs. predicted minutes                            pickup hour
tip       tip relative to fare                                    payment label
extras    total minus fare and tip                                route
========  ======================================================  ==================

Each deviation is a robust z-score: the offset from the peer median divided by the spread on that side,
scaled to match a standard deviation. Percentiles are used because they are robust to the anomalies.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.numbers import round2
from meterbook.functions.times import format_month
from meterbook.models.duration import DurationModel
from meterbook.models.factors import join_factor_level
from meterbook.models.tariff import fit_tariffs
from meterbook.operators.clean import ROUTE_KEY, TRIP_KEY
from meterbook.operators.joins import join_summary
from meterbook.operators.percentiles import exact_percentiles
from meterbook.session import materialize

# Trips in smaller peer groups fall back to the global percentiles.
_MIN_PEER_GROUP_SIZE = 20

# Absolute z-score of the 5th and 95th percentiles of a normal distribution.
_TAIL_Z_SCORE = 1.645

_OUTPUT_TRIP_COLUMNS = (
    "trip_id",
    "payment_type_name",
    "trip_distance_miles",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
)


class _Signal(NamedTuple):
    value: Column
    peers: Sequence[Column | str]
    # Lower bound on the spread, so a zero-variance peer group does not inflate trivial differences.
    least_spread: float


def _build_signals() -> dict[str, _Signal]:
    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    miles = F.col("trip_distance_miles")
    minutes = F.col("trip_duration_minutes")
    tariff_fare = (
        F.col("base_fare") + F.col("per_mile") * miles + F.col("per_minute") * minutes
    )
    expected_fare = F.greatest(F.coalesce(tariff_fare, fare), F.lit(0.0))
    return {
        "fare": _Signal(F.log1p(fare) - F.log1p(expected_fare), ROUTE_KEY, 0.15),
        "distance": _Signal(F.log1p(miles), ROUTE_KEY, 0.2),
        "duration": _Signal(
            F.log1p(minutes) - F.log1p("predicted_minutes"),
            [F.hour("pickup_datetime")],
            0.2,
        ),
        "tip": _Signal(F.log1p(tip / (fare + 1)), ["payment_type_name"], 0.15),
        "extras": _Signal(
            F.asinh((F.col("total_amount") - fare - tip) / 10), ROUTE_KEY, 0.5
        ),
    }


def _compute_peer_percentiles(
    signal_values: DataFrame, signals: dict[str, _Signal]
) -> DataFrame:
    """Compute each signal's percentiles per peer group, plus global percentiles under a null level."""
    stack_args = []
    for name, signal in signals.items():
        for level in (F.xxhash64(*signal.peers), F.lit(None).cast("bigint")):
            stack_args += [F.lit(name), level, round2(name)]
    stacked = signal_values.select(
        F.stack(F.lit(2 * len(signals)), *stack_args).alias("factor", "level", "value")
    )
    percentiles = exact_percentiles(stacked, ["factor", "level"], "value", (5, 50, 95))
    return materialize(
        percentiles.filter(
            (F.col("n") >= _MIN_PEER_GROUP_SIZE) | F.col("level").isNull()
        ).drop("n"),
        "ranges",
    )


def score_trips(trips: DataFrame) -> DataFrame:
    """Score labelled trips with a signed deviation per signal, a combined ``anomaly_score`` and the main reason."""
    trips = materialize(
        trips.select(*TRIP_KEY, *_OUTPUT_TRIP_COLUMNS, "trip_date", "total_amount"),
        "trips",
    )
    tariffs = materialize(fit_tariffs(trips), "tariffs")
    signals = _build_signals()
    scored = (
        DurationModel.fit(trips)
        .predict(trips)
        .withColumn("trip_month", format_month("trip_date"))
        .join(tariffs, ["taxi_type", "trip_month"], "left")
        .withColumns({name: signal.value for name, signal in signals.items()})
    )
    percentiles = _compute_peer_percentiles(scored, signals)
    global_stats = {
        row.factor: row.asDict()
        for row in percentiles.filter(F.col("level").isNull()).collect()
    }
    for name, signal in signals.items():
        low, median, high = (
            F.coalesce(p, F.lit(global_stats.get(name, {}).get(p)))
            for p in ("p5", "p50", "p95")
        )
        offset = F.col(name) - median
        spread = F.greatest(
            F.when(offset > 0, high - median).otherwise(median - low),
            F.lit(signal.least_spread),
        )
        scored = (
            join_factor_level(scored, percentiles, name, signal.peers)
            .withColumn(f"{name}_deviation", _TAIL_Z_SCORE * offset / spread)
            .drop("p5", "p50", "p95")
        )
    deviations = {name: F.col(f"{name}_deviation") for name in signals}
    reasons = [
        F.struct(
            F.abs(value).alias("size"),
            F.when(value > 0, f"high_{name}").otherwise(f"low_{name}").alias("reason"),
        )
        for name, value in deviations.items()
    ]
    return scored.select(
        *TRIP_KEY,
        "trip_month",
        *_OUTPUT_TRIP_COLUMNS,
        *deviations.values(),
        round2(
            F.sqrt(reduce(add, (value * value for value in deviations.values())))
        ).alias("anomaly_score"),
        F.greatest(*reasons)["reason"].alias("main_reason"),
    )


def rank_trips(scored: DataFrame) -> DataFrame:
    """Add ``anomaly_rank``: 1 plus the number of higher-scoring trips in the same fleet and month.

    Scores have two decimals, so the window runs over a score histogram and does not grow with the trip count.
    """
    scored = materialize(scored, "scores")
    join_keys = ["taxi_type", "trip_month", "anomaly_score"]
    rank_window = Window.partitionBy("taxi_type", "trip_month").orderBy(
        F.desc("anomaly_score")
    )
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        scored.groupBy(*join_keys)
        .count()
        .select(*join_keys, rank.alias("anomaly_rank"))
    )
    return join_summary(scored, ranks, join_keys).select(
        *scored.columns, "anomaly_rank"
    )
