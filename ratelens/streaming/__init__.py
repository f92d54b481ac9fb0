"""Incremental jobs on Structured Streaming with resumable, exactly-once results tables."""
