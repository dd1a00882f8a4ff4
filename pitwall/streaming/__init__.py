"""Structured Streaming jobs: the lap producer, its consumer and the downstream live tables."""
