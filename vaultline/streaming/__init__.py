"""Streaming ingestion of ledger postings with Structured Streaming."""
