"""Incremental landing and maintenance on Structured Streaming."""
