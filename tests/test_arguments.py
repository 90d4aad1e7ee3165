"""Tests for run argument parsing and its consistency with the parsing of logged requests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from meterbook.arguments import DateWindow, parse_taxi_types, parse_date
from meterbook.plans.requests import parse_requests
from meterbook.schemas import RUN_REQUESTS
from tests.rows import make_df

MARCH_FIRST_VARIANTS = [
    "2025-03-01",
    "\t2025-03-01\u00a0\n",
    "2025-03-01 23:59",
    "2025-03-01T10",
    "2025-03-01T235959.5+0530",
    "2025-03-01T22:30:00-05:00",
    "2025-03-01T00:00:00Z",
]
INVALID_DATES = [
    None,
    "",
    "2025-02-29",
    "2025-3-1",
    "20250301",
    "0000-01-01",
    "2025-03-01T25:00",
    "2025-03-01Tnoon",
]


@pytest.mark.parametrize(
    "value", [*MARCH_FIRST_VARIANTS, date(2025, 3, 1), datetime(2025, 3, 1, 23, 30)]
)
def test_parse_date_ignores_time_and_offset(value):
    assert parse_date(value) == date(2025, 3, 1)


@pytest.mark.parametrize("value", INVALID_DATES)
def test_parse_date_rejects_invalid_input(value):
    with pytest.raises(ValueError):
        parse_date(value)


def test_request_date_parsing_matches_argument_parsing(spark):
    requests_df = make_df(
        spark,
        ({"start_date": text} for text in MARCH_FIRST_VARIANTS + INVALID_DATES),
        RUN_REQUESTS,
    )
    start_dates = [row.window_start for row in parse_requests(requests_df).collect()]
    assert start_dates == [date(2025, 3, 1)] * len(MARCH_FIRST_VARIANTS) + [None] * len(
        INVALID_DATES
    )


def test_date_window_includes_every_overlapping_month():
    window = DateWindow.of("2023-12-31", "2024-03-01")
    assert window.months == ["2023-12", "2024-01", "2024-02", "2024-03"]
    assert [(month.start.day, month.end.day) for month in window.by_month()] == [
        (31, 31),
        (1, 31),
        (1, 29),
        (1, 1),
    ]


def test_date_window_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        DateWindow.of("2024-01-02", "2024-01-01")


@pytest.mark.parametrize(
    ("names", "fleets"),
    [
        (None, ("yellow",)),
        ("GREEN", ("green",)),
        (["green", " Yellow ", "yellow", "blue", None], ("yellow", "green")),
    ],
)
def test_parse_taxi_types_normalizes_names(names, fleets):
    assert parse_taxi_types(names) == fleets


@pytest.mark.parametrize("names", [[], ["blue"], [None]])
def test_parse_taxi_types_requires_a_known_type(names):
    with pytest.raises(ValueError, match="No known fleet"):
        parse_taxi_types(names)
