"""Data-driven speed limits that detect outliers more precisely than a single fixed threshold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.trips import trip_speed
from meterbook.operators import clean
from meterbook.operators.clean import DEFAULT_LIMITS, Limits

_RESULT_SCHEMA = (
    "taxi_type string, pickup_hour int, trip_count bigint, kept_count bigint, "
    "mean_speed_mph double, limit_mph double"
)


def compute_adaptive_limits(
    history: DataFrame, num_stddevs: float = 3.0, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute a speed limit per fleet and pickup hour by sigma clipping until no outliers remain.

    Spark aggregates the deduplicated trips to a count per distinct speed. Distance (in hundredths of a
    mile) and duration (in whole minutes) are both bounded, so under the default limits a group's histogram
    has at most 8,001 x 180 entries regardless of data size. Clipping runs on it in one task per group.
    """

    def sigma_clip(group_key: tuple, histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("speed")
        speeds = histogram["speed"].to_numpy()
        counts = histogram["count"].to_numpy()
        trip_count = counts.sum()
        while True:
            mean = speeds[0] + np.average(speeds - speeds[0], weights=counts)
            max_deviation = num_stddevs * np.sqrt(
                np.average((speeds - mean) ** 2, weights=counts)
            )
            # The tolerance prevents floating-point error from dropping a speed exactly at the limit.
            is_inlier = np.abs(speeds - mean) <= max_deviation * (1 + 1e-12)
            if is_inlier.all():
                break
            speeds = speeds[is_inlier]
            counts = counts[is_inlier]
        row = {
            "taxi_type": group_key[0],
            "pickup_hour": group_key[1],
            "trip_count": trip_count,
            "kept_count": counts.sum(),
            "mean_speed_mph": mean,
            "limit_mph": mean + max_deviation,
        }
        return pa.Table.from_pylist([row])

    if num_stddevs < 1:
        raise ValueError(
            "Clipping at less than one standard deviation can remove every trip."
        )
    deduplicated = clean.add_trip_metrics(
        clean.deduplicate_trips(clean.filter_plausible_rows(history, limits)), limits
    )
    speed = trip_speed(F.col("trip_distance_miles"), F.col("trip_duration_minutes"))
    return (
        deduplicated.filter(clean.has_sound_duration(limits))
        .groupBy(
            "taxi_type",
            F.hour("pickup_datetime").alias("pickup_hour"),
            speed.alias("speed"),
        )
        .count()
        .groupBy("taxi_type", "pickup_hour")
        .applyInArrow(sigma_clip, _RESULT_SCHEMA)
    )
