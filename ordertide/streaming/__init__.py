"""Structured Streaming jobs that keep landed and report tables current."""
