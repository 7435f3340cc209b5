"""Data sources and storage utilities."""
