"""Structured Streaming jobs: exactly-once loading of landed files and an always-current report."""
