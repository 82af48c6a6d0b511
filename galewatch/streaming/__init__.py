"""Structured Streaming jobs that read from a landing folder."""
