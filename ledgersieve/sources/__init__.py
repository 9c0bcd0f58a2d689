"""Readers for the input tables, inbox folders, delimited text and JSON payloads."""
