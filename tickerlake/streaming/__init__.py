"""Structured Streaming jobs that keep bronze and the history current."""
