"""Models trained on the event tables."""
