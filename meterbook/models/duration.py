"""Trip duration prediction from distance, locations and pickup time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.models.factors import Factors, add_effects, aggregate_by_level, overall

# Pseudo-count of zero-residual trips that shrinks each level's effect toward zero.
_PRIOR_TRIPS = 25


def _log_miles() -> Column:
    return F.log(F.col("trip_distance_miles") + 0.1)


def _duration_factors() -> Factors:
    return {
        "fleet": ["taxi_type"],
        "time": [F.hour("pickup_datetime"), F.weekday("trip_date") >= 5],
        "pickup": ["pickup_location_id"],
        "dropoff": ["dropoff_location_id"],
    }


@dataclass(frozen=True)
class DurationModel:
    """Log-log regression of duration on distance, with fleet, time-of-day, pickup and dropoff effects.

    Fitting in log space targets the median duration, which keeps the absolute error small.
    """

    intercept: float
    slope: float
    effects: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the model on clean trips in a single pass."""
        x = _log_miles()
        y = F.log("trip_duration_minutes")
        sums = aggregate_by_level(
            trips, _duration_factors(), x=x, y=y, xx=x * x, xy=x * y
        )
        intercept = slope = 0.0
        if total := overall(sums):
            mean = {name: total[name] / total["n"] for name in ("x", "y", "xx", "xy")}
            variance = mean["xx"] - mean["x"] ** 2
            slope = (
                (mean["xy"] - mean["x"] * mean["y"]) / variance
                if variance > 1e-3
                else 0.0
            )
            intercept = mean["y"] - slope * mean["x"]
        residual_sum = F.col("y") - intercept * F.col("n") - slope * F.col("x")
        effect = residual_sum / (F.col("n") + _PRIOR_TRIPS)
        return cls(
            intercept, slope, sums.select("factor", "level", effect.alias("effect"))
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, which is positive even for unseen locations."""
        minutes = F.exp(self.intercept + self.slope * _log_miles() + F.col("effects"))
        return (
            add_effects(trips, _duration_factors(), self.effects)
            .withColumn("predicted_minutes", minutes)
            .drop("effects")
        )
