"""Continuous jobs on arriving call records (Structured Streaming)."""
