"""Continuous ingestion of catalogue drops with Structured Streaming."""
