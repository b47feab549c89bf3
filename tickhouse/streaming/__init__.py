"""Structured Streaming jobs over landed quote files as they arrive."""
