"""Declarative data quality checks, their evaluation, and the check suites for the four stored tables."""
