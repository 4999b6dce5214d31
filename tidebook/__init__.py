"""Tidebook: indexing and analytics for a concentrated-liquidity exchange, on Spark."""
