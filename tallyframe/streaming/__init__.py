"""Structured Streaming jobs: file ingestion and running daily totals, restartable from checkpoints."""
