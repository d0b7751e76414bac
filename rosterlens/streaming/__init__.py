"""Structured Streaming jobs that keep roster tables current as rows arrive."""
