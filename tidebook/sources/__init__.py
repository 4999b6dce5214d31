"""Table sources, sinks and schema definitions."""
