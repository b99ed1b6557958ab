"""Continuous ingestion of demand history with Structured Streaming."""
