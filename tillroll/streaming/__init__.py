"""Structured Streaming jobs over the sale-message log."""
