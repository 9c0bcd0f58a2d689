"""Batch jobs that write to a workspace."""
