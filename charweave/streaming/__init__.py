"""Structured Streaming versions of the running mention and pair totals."""
