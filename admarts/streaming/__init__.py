"""Structured Streaming versions of landing, survivors, attribution and marts."""
