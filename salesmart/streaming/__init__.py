"""Structured Streaming jobs over a drop folder of feed files."""
