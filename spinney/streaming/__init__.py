"""Structured Streaming versions of ingestion, scoring and monitoring."""
