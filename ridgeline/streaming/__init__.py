"""Structured Streaming jobs: supply-chain ingest, profile upserts, sentiment scoring."""
