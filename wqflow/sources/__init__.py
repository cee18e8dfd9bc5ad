"""Readers for the raw source tables and sinks for written results."""
