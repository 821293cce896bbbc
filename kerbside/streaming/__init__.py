"""Structured Streaming jobs and incremental merges into stored tables."""
