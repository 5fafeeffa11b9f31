"""Structured Streaming jobs that incrementally update stored results as observations and requests arrive."""
