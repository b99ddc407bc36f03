"""Ingestion, maintenance and aggregation of the log table."""
