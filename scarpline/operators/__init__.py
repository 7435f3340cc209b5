"""Distributed algorithms shared by jobs across multiple domains."""
