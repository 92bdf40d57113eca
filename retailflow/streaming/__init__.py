"""Structured Streaming forms of the transaction and image jobs."""
