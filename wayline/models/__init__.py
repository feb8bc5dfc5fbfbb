"""Spark ML training, scoring and metrics."""
