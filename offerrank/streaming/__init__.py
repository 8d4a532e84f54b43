"""Structured Streaming jobs over the visit and purchase logs."""
