"""Structured Streaming jobs: running counts and latest values kept in durable state."""
