"""Structured Streaming jobs that incrementally update the stage tables."""
