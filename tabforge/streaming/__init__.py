"""Structured Streaming jobs over arriving transfers."""
