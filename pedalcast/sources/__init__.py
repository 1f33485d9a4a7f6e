"""Readers of the raw input tables and writers of the job outputs."""
