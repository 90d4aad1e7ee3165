"""Tests for column expressions against values calculated by hand or with exact arithmetic."""

from __future__ import annotations

import hashlib
import math
import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from meterbook.functions import numbers, times, trips
from meterbook.schemas import BIGINT, TIMESTAMP_NTZ, DATE, DOUBLE, STRING, schema
from tests.rows import at, make_df, history, ingested_row


def evaluate_expression(spark, expression, values, data_type) -> list:
    df = make_df(spark, ({"x": value} for value in values), schema(x=data_type))
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_cents_rounds_floating_point_value_half_up(spark):
    rng = random.Random(0)
    amounts = [0.0, 0.004999999999999999, 0.005, 0.125, 1.005, 2.675, 45035996273704.97]
    amounts += [rng.randrange(10**6) / 1000 for _ in range(20_000)]
    expected = [
        math.floor(Fraction(amount * 100) + Fraction(1, 2)) for amount in amounts
    ]
    assert evaluate_expression(spark, numbers.cents, amounts, DOUBLE) == expected
    assert evaluate_expression(spark, numbers.round2, [1.005, 0.125, None], DOUBLE) == [
        1.0,
        0.13,
        None,
    ]


def test_large_amounts_round_or_raise_without_clamping(spark):
    assert evaluate_expression(spark, numbers.round2, [1e17, 5e17], DOUBLE) == [
        1e17,
        5e17,
    ]
    with pytest.raises(PySparkException, match="too large to count in cents"):
        evaluate_expression(spark, numbers.cents, [1e17], DOUBLE)


def test_signed_cents_round_away_from_zero(spark):
    assert evaluate_expression(
        spark, numbers.signed_cents, [-0.125, -0.004, 0.125], DOUBLE
    ) == [-13, 0, 13]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_for_any_partitioning(spark, partitions):
    df = spark.range(100_000, numPartitions=partitions)
    assert df.agg(numbers.exact_sum(F.lit(0.1))).first()[0] == 10_000.0


def test_coerce_numeric_parses_strings(spark):
    valid = {
        "2": 2,
        "2.": 2,
        " +2.00 ": 2,
        ".5": 0.5,
        "-1.5E1": -15,
        "0" * 50_000 + "7": 7,
    }
    # Synthetic invalid inputs, including some that Java or Spark would parse as numbers.
    invalid = [
        None,
        "",
        " ",
        "-",
        ".",
        "1,5",
        "$2",
        "2d",
        "0x1p1",
        "NaN",
        "Infinity",
        "1e999",
        "2\n",
        "２",
    ]
    invalid.append("9" * 50_000 + "x")
    parsed = evaluate_expression(
        spark, lambda x: numbers.coerce_numeric(x, STRING), [*valid, *invalid], STRING
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_numeric_coercion_preserves_precision_and_nulls_non_finite_values(spark):
    assert evaluate_expression(
        spark, lambda x: numbers.coerce_numeric(x, BIGINT), [2**62 + 1], BIGINT
    ) == [2**62 + 1]
    values = [1.5, math.nan, math.inf, -math.inf]
    assert evaluate_expression(
        spark, lambda x: numbers.coerce_numeric(x, DOUBLE), values, DOUBLE
    ) == [1.5, None, None, None]
    assert evaluate_expression(
        spark, numbers.whole_number, [2.9, -2.9, None, 1e30], DOUBLE
    ) == [2, -2, 0, None]


def test_coerce_timestamp_parses_strings(spark):
    valid = {
        "2025-03-09 02:30:00": "2025-03-09 02:30:00",
        " 2025-03-09T02:30:00Z ": "2025-03-09 02:30:00",
        "2025-12-31T22:00:00-05:00": "2026-01-01 03:00:00",
        "2025-01-01 00:00:00.5+05:30": "2024-12-31 18:30:00.500",
        "2025-01-01 00:00:00-00:30": "2025-01-01 00:30:00",
        "2025-01-01 00:00:00.999999999999": "2025-01-01 00:00:00.999999",
    }
    invalid = [
        None,
        "",
        "now",
        "2025",
        "2025-01-01",
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-1-1 1:00:00",
    ]
    invalid += [
        "0000-01-01 00:00:00",
        "2025-01-01 00:00:00 UTC",
        "2025-01-01 00:00:00+0530",
        "2025-01-01 00:00:00+25:00",
    ]
    parsed = evaluate_expression(
        spark, lambda x: times.coerce_timestamp(x, STRING), [*valid, *invalid], STRING
    )
    assert parsed == [*map(at, valid.values()), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("value", "data_type", "expected"),
    [
        (at("2025-11-02 06:30:00.25+00:00"), TimestampType(), "2025-11-02 06:30:00.25"),
        (1_700_000_000_123_456_789, BIGINT, "2023-11-14 22:13:20.123456"),
        (date(2025, 3, 9), DATE, "2025-03-09 00:00:00"),
    ],
)
def test_coerce_timestamp_converts_non_string_types(spark, value, data_type, expected):
    assert evaluate_expression(
        spark, lambda x: times.coerce_timestamp(x, data_type), [value], data_type
    ) == [at(expected)]


def test_epoch_seconds_conversion_ignores_daylight_saving(spark):
    timestamps = [
        at("2025-03-09 02:30:00"),
        at("2025-11-02 01:30:00"),
        at("1969-12-31 23:59:59"),
    ]
    seconds = [
        (timestamp - datetime(1970, 1, 1)).total_seconds() for timestamp in timestamps
    ]
    assert (
        evaluate_expression(spark, times.clock_seconds, timestamps, TIMESTAMP_NTZ)
        == seconds
    )
    assert (
        evaluate_expression(spark, times.from_clock_seconds, map(int, seconds), BIGINT)
        == timestamps
    )


def test_formatted_timestamps_truncate_to_seconds_and_round_trip(spark):
    assert evaluate_expression(
        spark, times.format_seconds, [at("2025-03-09 02:30:59.999")], TIMESTAMP_NTZ
    ) == ["2025-03-09 02:30:59"]
    assert evaluate_expression(
        spark, times.parse_seconds, ["2025-03-09 02:30:59", None], STRING
    ) == [at("2025-03-09 02:30:59"), None]


@pytest.mark.parametrize(
    ("pickup", "dropoff", "minutes"),
    [
        ("2024-01-15 10:00:59", "2024-01-15 10:01:01", 1),
        ("2024-01-15 10:00:00", "2024-01-15 10:00:59", 0),
        ("2024-03-10 01:50:00", "2024-03-10 03:10:00", 80),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 1),
    ],
)
def test_duration_counts_minute_boundaries(spark, pickup, dropoff, minutes):
    timestamps = (F.lit(text).cast(TIMESTAMP_NTZ) for text in (pickup, dropoff))
    assert (
        spark.range(1).select(trips.duration_minutes(*timestamps)).first()[0] == minutes
    )


def test_speed_and_tip_rate_handle_division_by_zero(spark):
    assert evaluate_expression(
        spark, lambda x: trips.trip_speed(F.lit(3.0), x), [15, 0], BIGINT
    ) == [12.0, None]
    assert evaluate_expression(
        spark, lambda x: trips.tip_rate(F.lit(4.0), x), [3.0, 0.0], DOUBLE
    ) == [133.33, 0.0]


def test_normalize_label_only_trims_spaces_and_lowercases(spark):
    names = ["yellow", " GREEN ", "\tYellow", " GRÜN ", None]
    assert evaluate_expression(spark, trips.normalize_label, names, STRING) == [
        "yellow",
        "green",
        "\tyellow",
        "grün",
        None,
    ]


def test_trip_id_matches_documented_hash(spark):
    digest = hashlib.md5(
        b"yellow|1|2024-01-15 10:00:00|2024-01-15 10:15:00|100|200|2000|2413"
    ).hexdigest()
    df = history(spark, ingested_row(total_amount=24.125))
    assert df.select(trips.trip_id()).first()[0] == int(digest[:15], 16) % (9 * 10**15)
