"""Structured Streaming jobs. Each is restartable and handles replayed batches idempotently."""
