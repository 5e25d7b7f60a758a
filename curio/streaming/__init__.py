"""Structured Streaming jobs: per-batch word counts and the upserted records table."""
