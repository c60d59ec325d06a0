"""Structured Streaming jobs over requests and the service log."""
