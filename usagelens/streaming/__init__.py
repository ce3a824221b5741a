"""Structured Streaming jobs: staging landed files, removing redelivered events,
keeping daily event totals and keeping the activity table current."""
