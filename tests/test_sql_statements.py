"""Test that every built-in job with a reference SQL statement returns exactly the same result as that statement."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_public_functions


def _discover_cases(*module_names: str) -> list:
    cases = []
    for module in map(import_module, module_names):
        statements = vars(import_module(f"{module.__package__}.sql"))
        jobs = get_public_functions(module).items()
        cases += [
            pytest.param(job, sql, id=name)
            for name, job in jobs
            if (sql := statements.get(name.upper()))
        ]
    return cases


JOB_CASES = _discover_cases(
    *(
        f"meterbook.{package}.jobs"
        for package in ("plans", "quality", "audits", "reports", "graphs")
    )
)
STEP_CASES = _discover_cases(
    *(f"meterbook.steps.{module}" for module in ("loading", "cleaning", "checking"))
)


@pytest.mark.parametrize(("job", "statement"), JOB_CASES)
def test_job_matches_sql_on_realistic_trips(sample, job, statement):
    assert_matches_sql(job(sample.spark, sample.path), statement, sample.path)


@pytest.mark.parametrize(("job", "statement"), JOB_CASES + STEP_CASES)
def test_job_matches_sql_on_edge_cases(awkward, job, statement):
    assert_matches_sql(job(awkward.spark, awkward.path), statement, awkward.path)
