"""Structured Streaming: sinks, merge-by-key tables and query runners."""
