"""Structured Streaming jobs over delivered feed files and audit events."""
