"""Structured Streaming jobs: landing, loading and running totals."""
