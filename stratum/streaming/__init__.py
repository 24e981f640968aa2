"""Structured Streaming jobs that keep downstream tables current."""
