"""Structured Streaming ingest of delivered trip files."""
