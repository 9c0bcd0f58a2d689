"""Models trained on historical mappings, deliveries and runs."""
