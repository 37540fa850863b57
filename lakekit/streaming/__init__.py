"""Structured Streaming jobs: checkpointed ingestion of landed files and streaming aggregates."""
