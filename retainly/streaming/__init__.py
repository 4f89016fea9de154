"""Structured Streaming jobs that score arriving subscriber records."""
