"""Readers for topics and tables, batch and streaming."""
