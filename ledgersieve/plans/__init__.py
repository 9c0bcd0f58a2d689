"""Prepare stored configuration so that a single Spark plan can process every feed."""
