"""Structured Streaming jobs that update output tables incrementally."""
