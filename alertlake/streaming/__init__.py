"""Structured Streaming: continuous ingestion and incrementally maintained tables."""
