"""Structured Streaming jobs over the arrival-ordered rating stream."""
