"""Structured Streaming jobs. Each starts a checkpointed query that can be stopped and restarted."""
