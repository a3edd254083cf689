"""Structured Streaming jobs that keep zone tables current as landed batches arrive."""
