"""Structured Streaming jobs over landed log lines."""
