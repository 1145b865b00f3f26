"""Readers for message topics, routing rules and dimension snapshots."""
