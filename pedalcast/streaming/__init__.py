"""Structured Streaming variant of the hourly trip counts."""
