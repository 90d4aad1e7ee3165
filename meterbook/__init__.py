"""Meterbook: load, clean, validate and report on taxi trip records with PySpark."""

from meterbook.arguments import DateWindow
from meterbook.operators.clean import Limits, clean_trips
from meterbook.operators.ingest import MissingColumnError
from meterbook.operators.report import daily_report
from meterbook.plans.load import NothingLoadedError
from meterbook.plans.runs import (
    ChecksFailedError,
    backfill,
    last_run,
    resume,
    run,
    stage_outcomes,
)
from meterbook.quality.custom import QueryCheck
from meterbook.session import build_session
from meterbook.sources.store import Store

__all__ = [
    "ChecksFailedError",
    "DateWindow",
    "Limits",
    "MissingColumnError",
    "NothingLoadedError",
    "QueryCheck",
    "Store",
    "backfill",
    "build_session",
    "clean_trips",
    "daily_report",
    "last_run",
    "resume",
    "run",
    "stage_outcomes",
]
