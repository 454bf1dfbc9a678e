"""File-triggered ingestion on Structured Streaming."""
