"""Structured Streaming jobs for the feeds. Each takes streaming DataFrames and returns its running query."""
