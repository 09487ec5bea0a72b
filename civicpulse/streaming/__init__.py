"""Structured Streaming jobs over the landing folder of raw request files."""
