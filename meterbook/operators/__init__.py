"""Core DataFrame transformations for ingestion, cleaning and reporting."""
