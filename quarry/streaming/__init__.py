"""Structured Streaming jobs and batch-by-batch merges that keep results current."""
