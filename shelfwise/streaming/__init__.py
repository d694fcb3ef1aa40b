"""Structured Streaming jobs: incremental loads and continuously maintained counts."""
