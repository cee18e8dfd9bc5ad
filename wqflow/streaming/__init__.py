"""Incremental loading of result exports with Structured Streaming."""
