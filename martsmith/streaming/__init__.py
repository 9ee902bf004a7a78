"""Structured Streaming jobs over arriving raw files."""
