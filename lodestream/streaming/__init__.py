"""Structured Streaming jobs: live enrichment, lookup maintenance, publishing."""
