"""Structured Streaming jobs. Each job is checkpointed and processes batches idempotently."""
