"""Structured Streaming jobs over arriving snapshot headers."""
