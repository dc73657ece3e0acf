"""Structured Streaming versions of the ingest, dedupe and report jobs."""
