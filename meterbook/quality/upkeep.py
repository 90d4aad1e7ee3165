"""Incremental updates to an existing store's tables and check results as new batches arrive."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterbook.operators.clean import DEFAULT_LIMITS, Limits
from meterbook.plans.refresh import update_tables
from meterbook.quality import suites
from meterbook.schemas import CHECK_RESULTS, STRING, schema
from meterbook.session import create_literal_df
from meterbook.sources.store import Store
from meterbook.sources.tables import Batch, Table

OUTCOMES_SCHEMA = schema(CHECK_RESULTS[:-1], outcome=STRING)


@dataclass(frozen=True)
class CheckReport:
    """Full-table results for all checks, plus the keys of the checks that are allowed to fail."""

    results: list[suites.CheckResult]
    waived: list[suites.CheckKey]

    def outcome(self, result: suites.CheckResult) -> str:
        """Classify a result as ``passed``, ``waived`` or ``failed``."""
        return (
            "passed"
            if result.passed
            else "waived" if result.key in self.waived else "failed"
        )

    @property
    def failed(self) -> bool:
        """Whether any check failed without a waiver."""
        return any(self.outcome(result) == "failed" for result in self.results)


def outcomes_table(store: Store) -> Table:
    """Return the table that holds each check's outcome after the latest batch."""
    return store.table("check_outcomes", OUTCOMES_SCHEMA)


def apply_batch(
    store: Store,
    ingested_df: DataFrame,
    waived: Iterable[suites.CheckKey] = (),
    limits: Limits = DEFAULT_LIMITS,
    batch: Batch | None = None,
) -> CheckReport:
    """Append rows, update the clean table and daily report, and save the updated results of all checks.

    Only new rows and changed days are checked. Check failures do not abort the batch. A waiver for
    an unknown check raises ``ValueError`` before anything is written.
    """
    waived = suites.validate_check_keys(waived, limits)
    run_id = uuid.uuid4().hex
    store.ingested.append(ingested_df, batch)
    update_tables(store, limits)
    results = [
        *suites.LOOKUP_SUITE.record(store, store.lookup.read(), run_id),
        *suites.record_ingested_checks(store, run_id),
        *suites.record_clean_checks(store, limits, run_id),
        *suites.REPORT_SUITE.record(store, store.report.read(), run_id),
    ]
    report = CheckReport(results, waived)
    outcomes = (
        result._asdict() | {"outcome": report.outcome(result)} for result in results
    )
    outcomes_table(store).replace(
        create_literal_df(store.spark, outcomes, OUTCOMES_SCHEMA)
    )
    return report
