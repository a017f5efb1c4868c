"""Structured Streaming jobs: the event load and running views kept up to date by state."""
