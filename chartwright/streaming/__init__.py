"""Structured Streaming jobs that incrementally update warehouse tables without dropping late data."""
