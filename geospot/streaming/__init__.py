"""Structured Streaming jobs: running zone and cell counts, tagging, deduplication."""
