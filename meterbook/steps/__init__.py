"""Standalone entry points for each loading, cleaning, reporting and validation step.

A pipeline run fuses these steps into a few Spark stages. Call a step from here to inspect its
effect on a data directory's tables, or to trace an unexpected metric upstream.
"""
