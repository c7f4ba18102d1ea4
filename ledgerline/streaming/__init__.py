"""Structured Streaming jobs over landed transaction files and the source change feed."""
