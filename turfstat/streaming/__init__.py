"""Structured Streaming jobs: the same plans as the batch jobs, run as deliveries land."""
