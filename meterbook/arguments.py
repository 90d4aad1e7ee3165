"""Parsing and validation of run arguments: the pickup date window and the fleets to load."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterbook.functions.times import midnight
from meterbook.schemas import DEFAULT_FLEETS, FLEETS

_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
_ISO_TIME = (
    f"{_HOUR}(?::?{_MINUTE_OR_SECOND}(?::?{_MINUTE_OR_SECOND}(?:[.,][0-9]+)?)?)?"
)

# Matches an ISO date (group 1) with an optional time and offset. Shared by Python and Spark
# so that real runs and dry runs validate dates the same way.
DATE_ARGUMENT_PATTERN = f"((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:[T ]{_ISO_TIME}(?:Z|[+-]{_ISO_TIME})?)?"


def parse_date(value: date | str | None) -> date:
    """Parse a date, datetime or ISO string into a date, ignoring any time and offset."""
    match = re.fullmatch(DATE_ARGUMENT_PATTERN, str(value).strip())
    if not match:
        raise ValueError(f"Not an ISO date: {value!r}")
    return date.fromisoformat(match[1])


def parse_taxi_types(names: str | Iterable[str | None] | None) -> tuple[str, ...]:
    """Return the known fleets in ``names``, ignoring case and surrounding whitespace. None defaults to yellow."""
    if names is None:
        return DEFAULT_FLEETS
    requested = {
        str(name).strip().lower()
        for name in ([names] if isinstance(names, str) else names)
    }
    if requested.isdisjoint(FLEETS):
        raise ValueError(
            f"No known fleet among {sorted(requested)}; choose from {list(FLEETS)}."
        )
    return tuple(fleet for fleet in FLEETS if fleet in requested)


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of pickup dates from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The window ends on {self.end}, before its start on {self.start}."
            )

    @classmethod
    def of(cls, start: date | str, end: date | str) -> DateWindow:
        """Create a window from dates or ISO strings."""
        return cls(parse_date(start), parse_date(end))

    @classmethod
    def year(cls, year: int) -> DateWindow:
        """Create a window covering a full calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    def by_month(self) -> list[DateWindow]:
        """Split the window at month boundaries."""
        windows, window_start = [], self.start
        while True:
            month_end = window_start.replace(
                day=calendar.monthrange(window_start.year, window_start.month)[1]
            )
            windows.append(DateWindow(window_start, min(month_end, self.end)))
            if month_end >= self.end:
                return windows
            window_start = month_end + timedelta(days=1)

    @property
    def months(self) -> list[str]:
        """The months that overlap the window, as ``YYYY-MM``."""
        return [
            f"{window.start.year:04d}-{window.start.month:02d}"
            for window in self.by_month()
        ]

    def touches(self, month: Column) -> Column:
        """Check whether a ``YYYY-MM`` month overlaps the window."""
        months = self.months
        return month.between(months[0], months[-1])

    def holds(self, timestamp: Column) -> Column:
        """Check whether a timestamp is in the window, using a range predicate that supports Parquet pushdown."""
        return (timestamp >= midnight(self.start)) & (
            timestamp < midnight(self.end) + F.expr("INTERVAL 1 DAY")
        )
