"""Sinks for job results: workspace tables, output folders and the run log."""
