"""Streaming jobs that incrementally update tables from interaction events."""
