"""Structured Streaming jobs over landing folders and incremental merges of numbered batches."""
