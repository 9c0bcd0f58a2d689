"""Structured Streaming jobs that incrementally update a workspace."""
