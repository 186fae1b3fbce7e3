"""Streaming jobs: Bronze ingestion, Silver merges, and incrementally updated tables."""
