"""Incremental jobs over open-ended input (Structured Streaming)."""
