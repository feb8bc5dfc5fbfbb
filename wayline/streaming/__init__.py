"""Structured Streaming jobs: incremental per-user features over arriving action files."""
