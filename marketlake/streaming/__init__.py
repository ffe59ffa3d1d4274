"""Structured Streaming jobs: incremental loads and continuously maintained rollups."""
