"""Structured Streaming jobs over new answers as they arrive."""
