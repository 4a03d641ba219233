"""Structured Streaming jobs over the arriving report lines."""
