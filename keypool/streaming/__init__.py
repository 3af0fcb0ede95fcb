"""Structured Streaming jobs: live daily demand and exactly-once request ingest."""
