"""Structured Streaming versions of the cohort counts."""
