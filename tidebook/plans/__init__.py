"""Batch jobs that modify a store: restore, ingestion, recovery and refresh."""
