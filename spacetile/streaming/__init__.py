"""Structured Streaming jobs that keep trip tables, cubes and answers current."""
