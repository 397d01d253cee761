"""Incremental ingestion of the stored feeds with Structured Streaming."""
