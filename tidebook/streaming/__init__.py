"""Structured Streaming jobs: the indexer and incrementally maintained tables."""
