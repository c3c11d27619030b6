"""Reusable DataFrame operators built from Spark's own aggregates, windows and joins."""
