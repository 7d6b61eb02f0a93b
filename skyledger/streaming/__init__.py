"""Structured Streaming jobs. Each processes the data that arrived since its last run, then stops."""
