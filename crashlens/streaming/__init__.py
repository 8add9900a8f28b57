"""Structured Streaming jobs over arriving crash, person and charge rows."""
