"""Structured Streaming jobs: continuous ingest of landed pages and a live daily rollup."""
