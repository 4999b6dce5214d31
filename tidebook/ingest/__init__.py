"""Ingestion of raw chain messages into typed events: reorg handling, routing, validation and decoding."""
