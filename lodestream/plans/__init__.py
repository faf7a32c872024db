"""Composed batch jobs: enrichment, table writes, change publishing."""
