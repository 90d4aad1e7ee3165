"""Derived columns for a single trip: id, fleet, duration, speed and tip rate."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterbook.functions.numbers import cents, round2
from meterbook.functions.times import clock_seconds
from meterbook.schemas import FLEETS

# Keep ids below 2**53 so tools that store numbers as doubles do not lose precision.
TRIP_ID_RANGE = 9_000_000_000_000_000


@cache
def trip_id() -> Column:
    """Compute a deterministic id for a row with the ingested table's schema.

    Numbers are hashed as integers and timestamps at second precision, so the id is independent of
    the source file's types and formatting. Ids can collide: never use one as a key on its own.
    """
    hash_input = F.concat_ws(
        "|",
        "taxi_type",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        cents("fare_amount"),
        cents("total_amount"),
    )
    return (
        F.conv(F.substring(F.md5(hash_input), 1, 15), 16, 10).cast("bigint")
        % TRIP_ID_RANGE
    )


def normalize_label(fleet: Column) -> Column:
    """Trim and lowercase a fleet name, short-circuiting for names that are already valid."""
    return F.when(fleet.isin(*FLEETS), fleet).otherwise(F.lower(F.trim(fleet)))


def duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Count the minute boundaries crossed between two timestamps: 10:00:59 to 10:01:01 counts as one."""
    return F.floor(clock_seconds(dropoff) / 60) - F.floor(clock_seconds(pickup) / 60)


def trip_speed(miles: Column, minutes: Column) -> Column:
    """Compute the unrounded speed in miles per hour, or null if the duration is zero."""
    return F.try_divide(miles, minutes / 60)


def tip_rate(tip: Column, fare: Column) -> Column:
    """Compute the tip as a rounded, uncapped percentage of the fare, or 0 if the fare is zero."""
    return round2(F.when(fare == 0, 0.0).otherwise(100 * tip / fare))
