"""Structured Streaming entry points: the batch operators run incrementally."""
