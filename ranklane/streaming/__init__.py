"""Structured Streaming forms of ingestion and online state."""
