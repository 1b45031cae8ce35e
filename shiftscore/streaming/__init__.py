"""Structured Streaming jobs that keep keyed facts current as exports arrive."""
