"""Structured Streaming jobs over the arriving play log."""
