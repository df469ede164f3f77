"""Structured Streaming versions of the live reports and the upload ingest."""
