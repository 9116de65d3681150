"""Structured Streaming jobs: listing ingest, running market share, dimension changes."""
