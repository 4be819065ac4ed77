"""Incremental intake of the fetch and attempt logs with Structured Streaming."""
