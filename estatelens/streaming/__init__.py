"""Structured Streaming versions of the activity reports."""
