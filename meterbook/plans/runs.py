"""Run, backfill and resume the pipeline from source files to the daily report.

The stages are lookup, ingest, clean and report. Each stage writes its table, runs that table's
data quality checks, then records its outcome in the store.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from meterbook.arguments import DateWindow, parse_taxi_types
from meterbook.operators.clean import DEFAULT_LIMITS, Limits
from meterbook.plans.load import NothingLoadedError, load_files, replace_lookup
from meterbook.plans.refresh import update_clean, update_report
from meterbook.quality import suites
from meterbook.quality.custom import QueryCheck
from meterbook.schemas import INT, STAGE_OUTCOME, STRING, schema
from meterbook.sources.store import Store
from meterbook.sources.tables import Batch

log = logging.getLogger(__name__)

STAGES = ("lookup", "ingest", "clean", "report")
PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

# User-defined checks, keyed by the stage after which they run.
CustomChecks = Mapping[str, Sequence[QueryCheck]]


@dataclass(frozen=True)
class StageOutcome:
    """The status and counts of a stage. A stage that was not reached is skipped and has no counts."""

    status: str = SKIPPED
    row_count: int | None = None
    failed_checks: int | None = None


@dataclass
class Run:
    """The arguments and progress needed to resume a run. Arguments are validated on construction."""

    source: str
    start: date | str
    end: date | str
    fleets: str | Iterable[str] | None
    lookup_csv: str | None
    blocking: bool
    limits: Limits
    own_checks: CustomChecks | None
    full_refresh: bool = False
    month_by_month: bool = False
    waived: Iterable[suites.CheckKey] = ()
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    attempt: int = 1
    months_done: list[str] = field(default_factory=list)
    stages: dict[str, StageOutcome] = field(default_factory=dict)

    def __post_init__(self) -> None:
        window = self.window
        self.start, self.end = window.start.isoformat(), window.end.isoformat()
        self.fleets = parse_taxi_types(self.fleets)
        self.source, self.lookup_csv = str(self.source), self.lookup_csv and str(
            self.lookup_csv
        )
        self.waived = suites.validate_check_keys(self.waived, self.limits)
        self.own_checks = dict(self.own_checks or {})
        if unknown_stages := sorted(self.own_checks.keys() - set(STAGES)):
            raise ValueError(
                f"Checks are given for {unknown_stages}, but the stages are {list(STAGES)}."
            )

    @property
    def window(self) -> DateWindow:
        """The pickup date range to load."""
        return DateWindow.of(self.start, self.end)

    def outcome(self, stage: str) -> StageOutcome:
        """Return a stage's outcome in the latest attempt."""
        return self.stages.get(stage, StageOutcome())


class ChecksFailedError(RuntimeError):
    """Raised when a table fails its checks, preventing downstream stages from running."""

    def __init__(self, failed_run: Run, stage: str, failures: list[str]) -> None:
        super().__init__(
            f"Run {failed_run.run_id} stopped at stage '{stage}': {', '.join(failures)}."
        )
        self.run = failed_run


def run(
    source: str,
    store: Store,
    start: date | str,
    end: date | str,
    fleets: str | Iterable[str] | None = None,
    full_refresh: bool = False,
    *,
    lookup_csv: str | None = None,
    blocking: bool = True,
    limits: Limits = DEFAULT_LIMITS,
    own_checks: CustomChecks | None = None,
    waived: Iterable[suites.CheckKey] = (),
) -> Run:
    """Load the trips picked up from ``start`` to ``end`` and refresh all tables.

    ``fleets`` defaults to yellow. With ``full_refresh`` the load overwrites all ingested history.
    Without ``lookup_csv`` an existing store keeps its lookup table, and a new one gets the default.
    A failed check raises ``ChecksFailedError`` before the next table is written. The failure is only
    recorded if ``blocking=False`` or the check is listed in ``waived`` by table, column and name.
    Custom checks in ``own_checks`` are treated like their stage's built-in checks. Arguments are
    validated before anything is written.
    """
    new_run = Run(
        source,
        start,
        end,
        fleets,
        lookup_csv,
        blocking,
        limits,
        own_checks,
        full_refresh,
        waived=waived,
    )
    return _RunAttempt(store, new_run).execute()


def backfill(
    source: str,
    store: Store,
    start: date | str,
    end: date | str,
    fleets: str | Iterable[str] | None = None,
    *,
    lookup_csv: str | None = None,
    blocking: bool = True,
    limits: Limits = DEFAULT_LIMITS,
    own_checks: CustomChecks | None = None,
    waived: Iterable[suites.CheckKey] = (),
    on_month_written: Callable[[str], None] | None = None,
) -> Run:
    """Like :func:`run`, but load one month at a time, as monthly runs would have.

    Each month reads only its own files. Months without valid rows are skipped; if all are skipped, the
    backfill fails. After an interruption at any point, :func:`resume` loads only the remaining months.
    ``on_month_written`` is called with each month, as ``YYYY-MM``, as soon as its rows are committed.
    """
    new_run = Run(
        source,
        start,
        end,
        fleets,
        lookup_csv,
        blocking,
        limits,
        own_checks,
        month_by_month=True,
        waived=waived,
    )
    return _RunAttempt(store, new_run, on_month_written).execute()


def last_run(store: Store) -> Run:
    """Return the last recorded state of the store's latest run."""
    if not (entry_count := len(store.runs)):
        raise LookupError(f"No run has been started in {store.root}.")
    record = store.runs.read(entry_count)
    stages = {
        stage: StageOutcome(**outcome) for stage, outcome in record["stages"].items()
    }
    custom_checks = {
        stage: [QueryCheck(**check) for check in checks]
        for stage, checks in record["own_checks"].items()
    }
    return Run(
        **record
        | {
            "limits": Limits(**record["limits"]),
            "own_checks": custom_checks,
            "stages": stages,
        }
    )


def stage_outcomes(store: Store) -> DataFrame:
    """Return one outcome per run, attempt and stage from the store's run journal."""
    journal_schema = schema(
        run_id=STRING, attempt=INT, stages=MapType(STRING, STAGE_OUTCOME)
    )
    return (
        store.runs.as_table(store.spark, journal_schema)
        .withColumn("stage", F.explode(F.lit(list(STAGES))))
        .groupBy("run_id", "attempt", "stage")
        .agg(F.max(F.try_element_at("stages", "stage")).alias("outcome"))
        .select("run_id", "attempt", "stage", "outcome.*")
        .fillna({"status": SKIPPED})
    )


def resume(
    store: Store, lookup_csv: str | None = None, waived: Iterable[suites.CheckKey] = ()
) -> Run:
    """Resume the store's latest run or backfill from its recorded state, without ingesting any batch twice.

    Failed checks are usually fixed by adding missing lookup codes, so the lookup table is reloaded
    (from ``lookup_csv`` if the file has moved) and its downstream tables are refreshed. Checks that
    cannot be fixed can be listed in ``waived``, which extends the run's existing waivers.
    """
    previous_run = last_run(store)
    previous_run = replace(previous_run, waived=[*previous_run.waived, *waived])
    ingest_outcome = previous_run.outcome("ingest")
    completed_stages = (
        {"ingest": ingest_outcome} if ingest_outcome.status == PASSED else {}
    )
    resumed_run = replace(
        previous_run,
        lookup_csv=lookup_csv or previous_run.lookup_csv,
        attempt=previous_run.attempt + 1,
        stages=completed_stages,
    )
    return _RunAttempt(store, resumed_run).execute()


@dataclass
class _RunAttempt:
    """A single attempt at executing the stages of a run."""

    store: Store
    run: Run
    on_month_written: Callable[[str], None] | None = None

    def execute(self) -> Run:
        store, current_run = self.store, self.run
        self._record()

        if current_run.lookup_csv or not store.lookup.version().number:
            replace_lookup(store, current_run.lookup_csv)
        self._conclude(
            "lookup",
            suites.LOOKUP_SUITE.record(store, store.lookup.read(), current_run.run_id),
        )

        if "ingest" not in current_run.stages:
            self._ingest()
            self._conclude(
                "ingest", suites.record_ingested_checks(store, current_run.run_id)
            )

        update_clean(store, current_run.limits)
        self._conclude(
            "clean",
            suites.record_clean_checks(store, current_run.limits, current_run.run_id),
        )

        update_report(store)
        self._conclude(
            "report",
            suites.REPORT_SUITE.record(store, store.report.read(), current_run.run_id),
        )
        return current_run

    def _ingest(self) -> None:
        """Load each date window as a numbered batch, so retries are idempotent."""
        current_run = self.run
        if not current_run.month_by_month:
            batch = Batch(current_run.run_id)
            load_files(
                self.store,
                current_run.source,
                current_run.window,
                current_run.fleets,
                current_run.full_refresh,
                batch,
            )
            return
        skipped_outcomes = []
        for batch_number, window in enumerate(current_run.window.by_month()):
            (month,) = window.months
            if month in current_run.months_done:
                continue
            try:
                load_files(
                    self.store,
                    current_run.source,
                    window,
                    current_run.fleets,
                    batch=Batch(current_run.run_id, batch_number),
                )
            except NothingLoadedError as error:
                log.warning("Passing over %s. %s", month, error)
                skipped_outcomes += error.outcomes
            if self.on_month_written:
                self.on_month_written(month)
            current_run.months_done.append(month)
            self._record()
        if not self.store.ingested.contains(Batch(current_run.run_id)):
            current_run.months_done.clear()
            self._record()
            raise NothingLoadedError(skipped_outcomes)

    def _conclude(self, stage: str, results: list[suites.CheckResult]) -> None:
        if custom_checks := self.run.own_checks.get(stage):
            results = results + suites.record_query_checks(
                self.store, custom_checks, results[0], self.run.run_id
            )
        failed_results = [
            result
            for result in results
            if not result.passed and result.key not in self.run.waived
        ]
        failures = [
            f"{result.label} observed {result.observed}" for result in failed_results
        ]
        status = FAILED if failures else PASSED
        self.run.stages[stage] = StageOutcome(
            status, results[0].rows_checked, len(failures)
        )
        self._record()
        log.info("Stage %s %s. %s", stage, status, "; ".join(failures))
        if failures and self.run.blocking:
            raise ChecksFailedError(self.run, stage, failures)

    def _record(self) -> None:
        journal = self.store.runs
        journal.write(len(journal) + 1, asdict(self.run))
