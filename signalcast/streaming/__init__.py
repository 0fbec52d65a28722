"""Structured Streaming jobs: scoring, de-duplication, running quality counts, hourly request
counts and an incrementally maintained feature table, each resumable from its checkpoint."""
