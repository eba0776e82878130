"""Structured Streaming jobs: checkpointed, rate-limited ingestion of landed files."""
