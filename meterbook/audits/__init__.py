"""Data audits covering source deliveries, loads, cleaning, restatements and anomalies."""
