"""Lenient numeric parsing, rounding to cents and order-independent sums."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType, NumericType

# Possessive quantifiers prevent excessive backtracking on long digit sequences in malformed input.
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Adding exactly 0.5 before flooring would round 0.49999999999999994 up to 1.
_JUST_BELOW_HALF = math.nextafter(0.5, 0.0)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above every number, including infinity."""
    return F.abs(value) < math.inf


def coerce_numeric(value: Column, data_type: DataType) -> Column:
    """Cast a source value to a number, returning null if it is invalid or not finite.

    Integers and booleans become bigints, so large ids lose no precision; everything else becomes a double.
    """
    if isinstance(data_type, (IntegralType, BooleanType)):
        return value.cast("bigint")
    if isinstance(data_type, NumericType):
        number = value.cast("double")
        return F.when(is_finite(number), number)
    text = value.cast("string")
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def whole_number(value: Column) -> Column:
    """Truncate a number to a bigint, returning 0 for null input and null on overflow."""
    return F.coalesce(value, F.lit(0)).try_cast("bigint")


def _to_hundredths(amount: Column | str) -> Column:
    return (F.col(amount) if isinstance(amount, str) else amount) * 100


def cents(amount: Column | str) -> Column:
    """Convert a non-negative amount to integer cents by multiplying the double by 100 and rounding half up.

    Fails the job on bigint overflow. Spark's ``round`` is avoided because it uses the decimal string
    representation, which is slow and rounds 1.005 up even though the double is below the midpoint.
    """
    hundredths = _to_hundredths(amount)
    overflow_error = F.raise_error(
        F.format_string("The amount %s is too large to count in cents.", amount)
    )
    return F.when(hundredths >= float(2**63), overflow_error).otherwise(
        F.floor(hundredths + _JUST_BELOW_HALF)
    )


def unbounded_cents(amount: Column | str) -> Column:
    """Convert to cents like :func:`cents`, but return a double to avoid bigint overflow."""
    # When floor saturates at the maximum bigint, the double is already integral and is the greater value.
    return F.greatest(
        F.floor(_to_hundredths(amount) + _JUST_BELOW_HALF),
        F.rint(_to_hundredths(amount)),
    )


def signed_cents(amount: Column | str) -> Column:
    """Convert a signed amount to whole cents as a double, rounding half away from zero."""
    return F.signum(amount) * unbounded_cents(F.abs(amount))


def round2(value: Column | str) -> Column:
    """Round a non-negative double half up to two decimal places."""
    return unbounded_cents(value) / 100


def sum_hundredths(value: Column) -> Column:
    """Sum values with two decimal places and return the total in hundredths.

    Integer addition in doubles is exact up to 2**53, so the result is independent of partitioning,
    and a single extreme amount cannot overflow the sum and fail the job.
    """
    return F.sum(F.rint(value * 100))


def exact_sum(value: Column) -> Column:
    """Return the exact sum of values with two decimal places."""
    return sum_hundredths(value) / 100
