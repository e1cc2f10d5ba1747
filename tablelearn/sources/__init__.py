"""Readers that turn delivered files, text lines and caller rows into typed tables."""
